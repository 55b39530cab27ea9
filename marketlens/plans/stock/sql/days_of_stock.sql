WITH sold AS (
    SELECT sku, coalesce(sum(quantity), 0)::BIGINT AS units_sold, units_sold / 30 AS daily_units
    FROM {{completed_lines}}
    WHERE sku IS NOT NULL AND order_date::DATE BETWEEN $run_date - 30 AND $run_date - 1
    GROUP BY sku
)
SELECT sku, units_sold, daily_units, coalesce(sum(stock), 0)::BIGINT AS stock,
       count(id) > 0 AS in_inventory,
       coalesce(sum(stock), 0) / nullif(daily_units, 0) AS days_remaining
FROM sold LEFT JOIN inv_final_stock USING (sku)
GROUP BY sku, units_sold, daily_units
