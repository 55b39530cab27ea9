WITH inputs AS (
    SELECT * EXCLUDE (revenue), revenue AS earned FROM {{listing_sales_last_month}}
    UNION ALL BY NAME
    SELECT ref_id, which_channel, market_place, sub_source, impression, click
    FROM traffic_data WHERE date_trunc('month', date) = DATE '2026-06-01'
    UNION ALL BY NAME
    SELECT ref_id, source AS which_channel, marketplace AS market_place,
           sub_source_id AS sub_source, impressions, clicks, spend, sales
    FROM {{advertised_product_performance}}
)
SELECT ref_id, which_channel, market_place, sub_source,
       coalesce(sum(earned), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(impression), 0)::BIGINT AS organic_impressions,
       coalesce(sum(click), 0)::BIGINT AS organic_clicks,
       coalesce(sum(impressions), 0)::BIGINT AS paid_impressions,
       coalesce(sum(clicks), 0)::BIGINT AS paid_clicks,
       coalesce(sum(spend), 0)::DECIMAL(18,2) AS ad_spend,
       coalesce(sum(sales), 0)::DECIMAL(18,2) AS paid_revenue,
       revenue - paid_revenue AS organic_revenue,
       100 * ad_spend / nullif(paid_revenue, 0) AS acos, paid_revenue / nullif(ad_spend, 0) AS roas,
       100 * ad_spend / nullif(revenue, 0) AS total_acos,
       revenue / nullif(ad_spend, 0) AS blended_roas
FROM inputs
WHERE ref_id IS NOT NULL AND which_channel IS NOT NULL
  AND market_place IS NOT NULL AND sub_source IS NOT NULL
GROUP BY ref_id, which_channel, market_place, sub_source
