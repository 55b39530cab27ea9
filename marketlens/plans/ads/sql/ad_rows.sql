-- Daily ad metrics with 0 for null, their campaign, and the grains they belong to.
SELECT * REPLACE (coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
                  coalesce(spend, 0) AS spend, coalesce(sales, 0) AS sales,
                  coalesce(orders, 0) AS orders),
       record_type = CASE source WHEN 1 THEN 'ad' WHEN 2 THEN 'campaign' WHEN 3 THEN 'campaign' END
           AS at_campaign_grain,
       record_type = CASE source WHEN 1 THEN 'ad' WHEN 2 THEN 'ad' WHEN 3 THEN 'product' END
           AS at_product_grain,
       date_trunc('month', date)::DATE AS month
FROM ppc_performance LEFT JOIN {{current_campaigns}} USING (source, parent_id)
