SELECT marketplace, match_type, count(DISTINCT term) AS keyword_count,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DECIMAL(18,2) AS spend, sum(sales)::DECIMAL(18,2) AS sales,
       sum(orders)::DECIMAL(18,2) AS orders,
       100 * sum(spend) / nullif(sum(sales), 0) AS acos,
       sum(sales) / nullif(sum(spend), 0) AS roas,
       100 * sum(clicks) / nullif(sum(impressions), 0) AS ctr,
       sum(spend) / nullif(sum(clicks), 0) AS cpc
FROM {{ad_rows}}
WHERE source = 1 AND record_type = 'keyword' AND month = DATE '2026-05-01'
GROUP BY ALL
