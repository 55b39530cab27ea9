-- Each listing's figures, owner and segment per period.
WITH figures AS (
    SELECT date_trunc('month', date)::DATE + if(day(date) > 14, 14, 0) AS period_start,
           ref_id, which_channel, market_place, sub_source, min(category_name) AS category_name,
           min(lower(user_name)) AS owner, coalesce(sum(impression), 0)::BIGINT AS impressions,
           coalesce(sum(click), 0)::BIGINT AS clicks,
           coalesce(sum(conversion), 0)::DECIMAL(18,2) AS conversions
    FROM traffic_data
    WHERE which_channel IN (1, 2) AND day(date) <= 28
      AND ref_id IS NOT NULL AND market_place IS NOT NULL AND sub_source IS NOT NULL
    GROUP BY ALL
)
SELECT *, concat(if(impressions > median(impressions) OVER peers, 'H', 'L'),
                 if(clicks > median(clicks) OVER peers, 'H', 'L'),
                 if(conversions > median(conversions::DECIMAL(20,4)) OVER peers, 'H', 'L'))
              AS segment,
       CASE segment WHEN 'HHH' THEN 'Champions' WHEN 'HHL' THEN 'Leaky Buckets'
                    WHEN 'HLH' THEN 'Wallflowers' WHEN 'LHH' THEN 'Hidden Gems'
                    WHEN 'LLH' THEN 'Niche Winners' WHEN 'LLL' THEN 'Dead Horses'
                    ELSE 'Unclassified' END AS segment_name
FROM figures
WINDOW peers AS (PARTITION BY period_start, category_name)
