WITH bases AS (
    SELECT DISTINCT ref_id, which_channel, market_place, sub_source, base_sku,
           CASE WHEN market_place = 'UK' THEN 'UK'
                WHEN market_place IN ('US', 'Canada', 'Mexico') THEN 'US'
                ELSE 'Germany' END AS location
    FROM {{valid_listings}} LEFT JOIN {{sku_verification}} USING (resolved_sku)
    WHERE sellable AND ref_id IS NOT NULL AND which_channel IS NOT NULL
      AND market_place IS NOT NULL AND sub_source IS NOT NULL
)
SELECT ref_id, which_channel, market_place, sub_source, location,
       string_agg(DISTINCT base_sku, ', ' ORDER BY base_sku) AS base_skus,
       count(base_sku) = 0 AS unresolved, coalesce(sum(stock), 0)::BIGINT AS stock
FROM bases LEFT JOIN inv_final_stock ON sku = base_sku AND warehouse_location = location
GROUP BY ALL
