WITH sold AS (SELECT * FROM {{completed_lines}} WHERE source_name = 'AMAZON'),
products AS (
    SELECT order_id, asin, count(*) OVER (PARTITION BY order_id) AS parts
    FROM (SELECT DISTINCT order_id, asin FROM sold)
), amounts AS (
    SELECT asin, ccy, 'revenue' AS item, coalesce(order_total, 0)::DECIMAL(26,8) AS share FROM sold
    UNION ALL
    SELECT asin, ccy, item, coalesce(part / parts, 0)::DECIMAL(26,8)
    FROM {{ledger_entries}} JOIN products USING (order_id)
    WHERE source = 1 AND event IN ('ShipmentEventList', 'RefundEventList')
)
SELECT asin, ccy, sum(if(item = 'revenue', share, 0))::DECIMAL(18,2) AS revenue,
       sum(if(item = 'fees', share, 0))::DECIMAL(18,2) AS fees,
       sum(if(item = 'refunds', share, 0))::DECIMAL(18,2) AS refunds,
       revenue + fees + refunds AS net_profit
FROM amounts
GROUP BY asin, ccy
