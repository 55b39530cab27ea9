WITH latest AS (
    FROM {{listing_segments}} QUALIFY period_start = max(period_start) OVER ()
), sold AS (
    SELECT DISTINCT if(source_name = 'AMAZON', asin, item_id) AS ref_id,
           if(source_name = 'AMAZON', 1, 2) AS which_channel, sku
    FROM order_transaction
    WHERE source_name IN ('AMAZON', 'EBAY') AND sku IS NOT NULL
), held AS (
    SELECT ref_id, which_channel, count(DISTINCT sku) AS skus,
           coalesce(sum(stock), 0)::BIGINT AS stock
    FROM sold LEFT JOIN inv_final_stock USING (sku)
    GROUP BY ALL
), ads AS (
    SELECT ref_id, marketplace AS market_place, sub_source_id AS sub_source,
           sum(spend) AS spend, sum(sales) AS sales
    FROM ppc_performance JOIN {{current_campaigns}} USING (source, parent_id)
    WHERE source = 1 AND record_type = 'ad' AND ref_id <> '0' AND campaign_type <> 'SB'
      AND date - (SELECT max(period_start)::DATE FROM latest) BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT period_start, ref_id, which_channel, market_place, sub_source, category_name, segment_name,
       coalesce(skus, 0) AS sku_count, stock,
       if(which_channel = 1, coalesce(spend, 0), NULL)::DECIMAL(18,2) AS ad_spend,
       if(which_channel = 1, coalesce(sales, 0), NULL)::DECIMAL(18,2) AS ad_sales
FROM latest
LEFT JOIN held USING (ref_id, which_channel)
LEFT JOIN ads USING (ref_id, market_place, sub_source)
