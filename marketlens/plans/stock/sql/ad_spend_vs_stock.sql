WITH spending AS (
    SELECT source, marketplace, if(source = 3, sku, ref_id) AS listing_id, sub_source_id,
           sum(spend)::DECIMAL(18,2) AS spend
    FROM {{ad_rows}}
    WHERE at_product_grain AND date >= $run_date - 7 AND listing_id <> '0'
      AND (source <> 1 OR sku <> '0' AND NOT sku ^@ 'amzn.gr.')
      AND campaign_type NOT IN ('SB', 'ON_SITE')
    GROUP BY ALL
), stocked AS MATERIALIZED (
    SELECT s.*, base_skus, coalesce(stock, 0) AS stock, coalesce(unresolved, true) AS unresolved
    FROM spending s
    LEFT JOIN {{listing_stock}} ON ref_id = listing_id AND which_channel = source
        AND market_place = marketplace AND sub_source = sub_source_id
    WHERE spend > 0
), listed AS (
    SELECT 'top_spend' AS list_name, * FROM stocked
    UNION ALL
    SELECT 'zero_stock', * FROM stocked WHERE stock = 0
)
SELECT list_name, source, marketplace,
       row_number() OVER (
           PARTITION BY list_name, source, marketplace
           ORDER BY spend DESC, listing_id, sub_source_id
       ) AS rank,
       listing_id, sub_source_id, spend, base_skus, stock, unresolved
FROM listed
QUALIFY rank <= 10
