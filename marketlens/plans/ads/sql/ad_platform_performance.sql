SELECT ['Amazon', 'eBay', 'Google Ads'][source] AS platform,
       CASE WHEN source <> 2 THEN NULL
            WHEN campaign_type = 'ON_SITE' THEN 'Advanced (CPC)'
            WHEN campaign_type = 'COST_PER_SALE' THEN 'Standard (CPS)'
            ELSE coalesce(campaign_type, 'UNSPECIFIED') END AS strategy,
       marketplace,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DECIMAL(18,2) AS spend, sum(sales)::DECIMAL(18,2) AS sales,
       sum(orders)::DECIMAL(18,2) AS orders,
       100 * sum(spend) / nullif(sum(sales), 0) AS acos,
       sum(sales) / nullif(sum(spend), 0) AS roas
FROM {{ad_rows}}
WHERE at_campaign_grain
GROUP BY ALL
