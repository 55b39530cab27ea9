WITH sold AS (
    SELECT * FROM {{completed_lines}} WHERE source_name = 'SHOPIFY' AND order_id IS NOT NULL
), amounts AS (
    SELECT order_id, ccy, revenue AS earned, 0 AS cost FROM sold
    UNION ALL
    SELECT order_id, ccy, 0, cost FROM {{ledger_entries}}
    WHERE source = 3 AND order_id IN (SELECT order_id FROM sold)
)
SELECT order_id, ccy, sum(earned)::DECIMAL(18,2) AS revenue, sum(cost)::DECIMAL(18,2) AS expense,
       revenue - expense AS net_profit
FROM amounts
GROUP BY order_id, ccy
