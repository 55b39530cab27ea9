SELECT s.*, month IS NOT NULL AS has_traffic, coalesce(impressions, 0) AS impressions,
       coalesce(clicks, 0) AS clicks, coalesce(conversions, 0) AS conversions, ctr, cvr
FROM {{listing_sales_last_month}} s
LEFT JOIN (SELECT * FROM {{traffic_funnel}} WHERE month = DATE '2026-06-01')
    USING (ref_id, which_channel, market_place, sub_source)
