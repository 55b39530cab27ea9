WITH movements AS (
    SELECT sku, quantity AS sold, 0 AS is_return, 0 AS returned
    FROM {{completed_lines}}
    WHERE source_name = 'AMAZON' AND order_date >= $run_date - INTERVAL 3 MONTH
    UNION ALL
    SELECT sku, 0, 1, qty FROM {{recent_amazon_returns}}
)
SELECT coalesce(g.group_sku, sku) AS group_sku, coalesce(sum(sold), 0)::BIGINT AS units_sold,
       sum(is_return)::BIGINT AS return_count, coalesce(sum(returned), 0)::BIGINT AS units_returned,
       100 * units_returned / nullif(units_sold, 0) AS return_rate_pct
FROM movements LEFT JOIN {{sku_identity_groups}} g USING (sku)
WHERE sku IS NOT NULL
GROUP BY 1
