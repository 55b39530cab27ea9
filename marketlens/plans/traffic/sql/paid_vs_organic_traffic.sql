WITH organic AS (
    SELECT * FROM {{traffic_funnel}} WHERE month = DATE '2026-06-01' AND which_channel = 1
), paid AS (
    SELECT ref_id, marketplace AS market_place, sub_source_id AS sub_source,
           sum(impressions) AS impressions, sum(clicks) / nullif(sum(impressions), 0) AS ctr,
           sum(orders) / nullif(sum(clicks), 0) AS cvr
    FROM {{ad_rows}}
    WHERE month = DATE '2026-06-01' AND source = 1 AND record_type = 'ad' AND campaign_type <> 'SB'
    GROUP BY ALL
)
SELECT ref_id, market_place, sub_source, coalesce(o.impressions, 0) AS organic_impressions,
       coalesce(p.impressions, 0)::BIGINT AS paid_impressions,
       o.ctr AS organic_ctr, p.ctr AS paid_ctr, o.cvr AS organic_cvr, p.cvr AS paid_cvr,
       paid_impressions / nullif(organic_impressions + paid_impressions, 0) AS paid_share
FROM organic o FULL JOIN paid p USING (ref_id, market_place, sub_source)
WHERE ref_id <> '0' AND market_place IS NOT NULL AND sub_source IS NOT NULL
