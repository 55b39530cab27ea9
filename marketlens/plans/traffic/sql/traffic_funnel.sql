SELECT date_trunc('month', date)::DATE AS month, ref_id, which_channel, market_place, sub_source,
       coalesce(sum(impression), 0)::BIGINT AS impressions,
       coalesce(sum(click), 0)::BIGINT AS clicks,
       coalesce(sum(conversion), 0)::DECIMAL(18,2) AS conversions,
       clicks / nullif(impressions, 0) AS ctr, conversions / nullif(clicks, 0) AS cvr
FROM traffic_data
WHERE date IS NOT NULL
GROUP BY month, ref_id, which_channel, market_place, sub_source
