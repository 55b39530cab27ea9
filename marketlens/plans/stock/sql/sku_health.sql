WITH sold AS (
    SELECT * FROM {{completed_lines}} WHERE date_trunc('month', order_date) = DATE '2026-06-01'
), order_skus AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, order_id) AS parts
    FROM (SELECT DISTINCT source_name, order_id, sku FROM sold)
), listing_skus AS (
    SELECT *, count(*) OVER (PARTITION BY source, marketplace, sub_source_id, ref_id) AS parts
    FROM (
        SELECT DISTINCT source, market_place AS marketplace, order_sub_source AS sub_source_id,
               if(source = 1, asin, product_id) AS ref_id, sku
        FROM sold
    )
), amounts AS (
    SELECT sku, ccy, coalesce(order_total, 0)::DECIMAL(26,8) AS earned, 0 AS cost, 0 AS advertising
    FROM sold
    UNION ALL
    SELECT sku, ccy, NULL, (platform_cost / parts)::DECIMAL(26,8), 0
    FROM {{landed_margin}} JOIN order_skus USING (source_name, order_id)
    UNION ALL
    SELECT l.sku,
           CASE WHEN marketplace IS NULL THEN 'UNSPECIFIED' WHEN marketplace = 'UK' THEN 'GBP'
                WHEN marketplace = 'US' THEN 'USD' WHEN marketplace = 'Canada' THEN 'CAD'
                ELSE 'EUR' END,
           NULL, 0, (spend / coalesce(parts, 1))::DECIMAL(26,8)
    FROM {{advertised_product_performance}}
    LEFT JOIN listing_skus l USING (source, marketplace, sub_source_id, ref_id)
    WHERE source IN (1, 3)
), totals AS (
    SELECT sku, ccy, coalesce(sum(earned), 0)::DECIMAL(18,2) AS revenue,
           sum(cost)::DECIMAL(18,2) AS platform_cost, sum(advertising)::DECIMAL(18,2) AS ad_spend,
           revenue - platform_cost - ad_spend AS net_profit
    FROM amounts
    GROUP BY sku, ccy
    HAVING count(earned) > 0 OR platform_cost <> 0 OR ad_spend <> 0
)
SELECT *, 30 * (SELECT coalesce(sum(stock), 0) FROM inv_final_stock WHERE sku = t.sku)
          / (SELECT nullif(sum(quantity), 0) FROM sold WHERE sku = t.sku) AS days_of_stock
FROM totals t
