SELECT CASE grouping(warehouse_location, warehouse_name)
            WHEN 0 THEN 'warehouse' WHEN 1 THEN 'location' ELSE 'sku' END AS level,
       sku, warehouse_location, warehouse_name, coalesce(sum(stock), 0)::BIGINT AS stock,
       CASE WHEN sum(stock) >= 10 THEN 'in' WHEN sum(stock) > 0 THEN 'low' ELSE 'out' END AS state,
       CASE WHEN sku LIKE '%+%' THEN 'combo' WHEN sku LIKE '%PK' THEN 'pack' ELSE 'single' END
           AS sku_type
FROM inv_final_stock
WHERE sku IS NOT NULL
GROUP BY sku, ROLLUP (warehouse_location, warehouse_name)
