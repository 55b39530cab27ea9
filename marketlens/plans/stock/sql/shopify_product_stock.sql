WITH links AS (
    SELECT split_part(entry, '_', 3) AS product_id, split_part(entry, '_', 4) AS ref_id
    FROM (SELECT unnest(merchant_products).product_id AS entry FROM listing_data)
    WHERE regexp_full_match(lower(entry), 'shopify_[a-z]+_[0-9]+_[0-9]+')
    UNION
    SELECT ref_id, sku
    FROM ppc_performance
    WHERE source = 3 AND record_type = 'product' AND ref_id <> '0' AND sku <> '0'
), variants AS (
    SELECT product_id, ref_id, market_place, sub_source, location, base_sku
    FROM links
    JOIN {{listing_stock}} USING (ref_id)
    JOIN {{valid_listings}} USING (ref_id, which_channel, market_place, sub_source)
    LEFT JOIN {{sku_verification}} USING (resolved_sku)
    WHERE which_channel = 3 AND sellable
), counted AS (
    SELECT product_id, market_place, sub_source, count(DISTINCT ref_id) AS listed,
           count(base_sku) AS resolved
    FROM variants
    GROUP BY ALL
), held AS (
    SELECT product_id, market_place, sub_source, sum(stock) AS units
    FROM (SELECT DISTINCT * EXCLUDE (ref_id) FROM variants)
    JOIN inv_final_stock ON sku = base_sku AND warehouse_location = location
    GROUP BY ALL
), seen AS (
    SELECT ref_id AS product_id, market_place, sub_source,
           coalesce(sum(impression), 0)::BIGINT AS impressions,
           coalesce(sum(click), 0)::BIGINT AS clicks
    FROM traffic_data
    WHERE which_channel = 3 AND date >= '2026-06-01' AND date < '2026-07-01'
    GROUP BY ALL
)
SELECT seen.*, coalesce(listed, 0) AS variant_count, coalesce(units, 0)::BIGINT AS stock,
       coalesce(resolved, 0) = 0 AS unresolved
FROM seen
LEFT JOIN counted USING (product_id, market_place, sub_source)
LEFT JOIN held USING (product_id, market_place, sub_source)
