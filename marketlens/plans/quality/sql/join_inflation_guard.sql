-- Makes the inflating join for real.
WITH joined AS (
    SELECT ccy, order_id, sum(refund) AS inflated, count(sku) AS named_pairs
    FROM {{recent_ebay_returns}} LEFT JOIN order_transaction USING (order_id)
    GROUP BY ALL
), direct AS (
    SELECT ccy, sum(refund)::DECIMAL(18,2) AS true_total FROM {{recent_ebay_returns}} GROUP BY ccy
)
SELECT ccy, true_total, sum(inflated)::DECIMAL(18,2) AS naive_total,
       naive_total - true_total AS overstatement,
       count(*) FILTER (named_pairs > 1) AS orders_that_fan_out
FROM direct JOIN joined USING (ccy)
GROUP BY ccy, true_total
