SELECT record_type, marketplace, keyword_text AS expression, term,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DECIMAL(18,2) AS spend, sum(sales)::DECIMAL(18,2) AS sales,
       sum(orders)::DECIMAL(18,2) AS orders,
       100 * sum(spend) / nullif(sum(sales), 0) AS acos,
       sum(sales) / nullif(sum(spend), 0) AS roas
FROM {{ad_rows}}
WHERE source = 1 AND record_type IN ('search_term', 'asin_target') AND month = DATE '2026-05-01'
  AND keyword_text IN ('close-match', 'loose-match', 'substitutes', 'complements')
GROUP BY ALL
