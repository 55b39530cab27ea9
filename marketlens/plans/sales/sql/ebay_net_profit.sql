WITH sold AS (SELECT * FROM {{completed_lines}} WHERE source_name = 'EBAY'),
products AS (
    SELECT order_id, item_id, count(*) OVER (PARTITION BY order_id) AS parts
    FROM (SELECT DISTINCT order_id, item_id FROM sold)
), amounts AS (
    SELECT item_id, ccy, 'revenue' AS item, coalesce(order_total, 0)::DECIMAL(26,8) AS share
    FROM sold
    UNION ALL
    SELECT p.item_id, ccy, item, coalesce(part / parts, 0)::DECIMAL(26,8)
    FROM {{ledger_entries}} JOIN products p USING (order_id)
    WHERE source = 2
)
SELECT item_id, ccy, sum(if(item = 'revenue', share, 0))::DECIMAL(18,2) AS revenue,
       sum(if(item = 'sale_fees', share, 0))::DECIMAL(18,2) AS sale_fees,
       sum(if(item = 'ad_fees', share, 0))::DECIMAL(18,2) AS ad_fees,
       sum(if(item = 'fee_reversals', share, 0))::DECIMAL(18,2) AS fee_reversals,
       revenue - sale_fees - ad_fees + fee_reversals AS net_profit
FROM amounts
GROUP BY item_id, ccy
