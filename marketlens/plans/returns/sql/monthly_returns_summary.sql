SELECT channel, ccy, sub_source, date_trunc('month', return_date)::DATE AS month,
       count(*) AS return_count, count(DISTINCT order_id) AS order_count,
       round_even(coalesce(sum(quantity), 0), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_refunded
FROM {{returns_of_all_channels}}
WHERE return_date IS NOT NULL
GROUP BY ALL
