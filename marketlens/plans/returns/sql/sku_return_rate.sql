SELECT source_name, sku, count(DISTINCT l.order_id) AS total_orders,
       count(DISTINCT r.order_id) AS returned_orders,
       100 * returned_orders / nullif(total_orders, 0) AS return_rate_pct
FROM {{completed_lines}} l
LEFT JOIN (SELECT DISTINCT channel, order_id FROM {{returns_of_all_channels}}) r
    ON r.order_id = l.order_id AND r.channel = lower(l.source_name)
WHERE source_name IN ('AMAZON', 'EBAY', 'SHOPIFY') AND order_date >= $run_date - 90
GROUP BY source_name, sku
