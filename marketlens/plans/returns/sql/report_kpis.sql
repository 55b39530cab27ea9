SELECT report, ccy, sum(return_count)::BIGINT AS total_returns,
       sum(total_refunded)::DECIMAL(18,2) AS total_refund,
       (sum(total_refunded) / sum(return_count))::DECIMAL(28,9)::DECIMAL(18,2) AS average_refund,
       count(DISTINCT subject) AS unique_subjects, max(total_refunded) AS largest_refund
FROM {{main_report_rows}}
WHERE return_count >= 2
GROUP BY report, ccy
