WITH judged AS (
    SELECT l.ref_id, l.which_channel, l.market_place, l.sub_source, v.id, v.sku, v.resolved_sku,
           count(DISTINCT v.resolved_sku) OVER (
               PARTITION BY l.ref_id, l.which_channel, l.market_place, l.sub_source, v.sku
           ) AS targets,
           v.resolved_sku ^@ 'amzn.gr.' AS is_alias
    FROM listing_data l LEFT JOIN {{valid_listings}} v ON v.id = l.id
)
SELECT ref_id, which_channel, market_place, sub_source, count(id) AS valid_rows,
       count(*) - count(id) AS flagged_rows, count(DISTINCT resolved_sku) AS resolved_skus,
       bool_or(sku IS NOT NULL AND targets > 1) AS inconsistent_mapping,
       count(*) FILTER (is_alias) AS alias_rows,
       count(*) FILTER (NOT is_alias AND regexp_matches(resolved_sku, '_|-(IDE|CA|IFR|NL)$'))
           AS suffix_rows,
       valid_rows = 1 AND resolved_skus = 1 AND alias_rows + suffix_rows = 0 AS ready
FROM judged
GROUP BY ref_id, which_channel, market_place, sub_source
