WITH sold AS (SELECT * FROM {{completed_lines}} WHERE order_id IS NOT NULL),
sold_orders AS (SELECT DISTINCT source_name, order_id FROM sold),
amounts AS (
    SELECT source_name, order_id, ccy, revenue AS earned, 0 AS cost, 0 AS postage FROM sold
    UNION ALL
    SELECT source_name, order_id, ccy, NULL, cost, 0
    FROM sold_orders JOIN {{ledger_entries}} USING (source_name, order_id)
    UNION ALL
    SELECT source_name, order_id, coalesce(carrier_charge_currency, 'UNSPECIFIED'), NULL, 0,
           coalesce(carrier_charge::DECIMAL(18,2), 0)
    FROM sold_orders JOIN order_shipping_billing_detail USING (order_id)
)
SELECT source_name, order_id, ccy, coalesce(sum(earned), 0)::DECIMAL(18,2) AS revenue,
       sum(cost)::DECIMAL(18,2) AS platform_cost, sum(postage)::DECIMAL(18,2) AS shipping_cost,
       revenue - platform_cost - shipping_cost AS net_margin
FROM amounts
GROUP BY source_name, order_id, ccy
HAVING count(earned) > 0 OR platform_cost <> 0 OR shipping_cost <> 0
