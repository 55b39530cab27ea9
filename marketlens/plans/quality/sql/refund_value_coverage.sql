SELECT ccy, count(*) AS return_count, count(*) - count(refunded_amount) AS no_refund_value,
       (100 * no_refund_value / count(*))::DECIMAL(20,10)::DECIMAL(5,1) AS pct_uncosted,
       sum(refund)::DECIMAL(18,2) AS refund_reported
FROM {{recent_amazon_returns}}
GROUP BY ccy
