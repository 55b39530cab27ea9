WITH sold_or_advertised AS (
    SELECT ref_id, which_channel, market_place, sub_source FROM {{listing_sales_last_month}}
    UNION
    SELECT ref_id, source, marketplace, sub_source_id FROM {{advertised_product_performance}}
)
SELECT * EXCLUDE (organic_impressions, organic_clicks, paid_impressions, paid_clicks)
FROM {{full_funnel}} JOIN sold_or_advertised USING (ref_id, which_channel, market_place, sub_source)
