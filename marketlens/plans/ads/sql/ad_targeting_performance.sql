SELECT record_type, marketplace, parent_id AS campaign_id, term, keyword_text, match_type,
       CASE WHEN match_type IN ('BROAD', 'PHRASE', 'EXACT') THEN 'manual'
            WHEN match_type IN ('TARGETING_EXPRESSION', 'TARGETING_EXPRESSION_PREDEFINED')
            THEN 'auto' END AS targeting,
       campaign_name,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DECIMAL(18,2) AS spend, sum(sales)::DECIMAL(18,2) AS sales,
       sum(orders)::DECIMAL(18,2) AS orders,
       100 * sum(spend) / nullif(sum(sales), 0) AS acos,
       sum(sales) / nullif(sum(spend), 0) AS roas,
       sum(orders) > 0 AS converting
FROM {{ad_rows}}
WHERE source = 1 AND record_type IN ('keyword', 'search_term', 'asin_target')
  AND month = DATE '2026-05-01'
GROUP BY ALL
