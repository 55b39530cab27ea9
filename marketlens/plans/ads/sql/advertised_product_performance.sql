SELECT source, marketplace, sub_source_id, ref_id, sku,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DECIMAL(18,2) AS spend, sum(sales)::DECIMAL(18,2) AS sales,
       sum(orders)::DECIMAL(18,2) AS orders,
       100 * sum(spend) / nullif(sum(sales), 0) AS acos,
       sum(sales) / nullif(sum(spend), 0) AS roas
FROM {{ad_rows}}
WHERE at_product_grain AND month = DATE '2026-06-01' AND ref_id <> '0'
  AND (source <> 1 OR campaign_type <> 'SB')
GROUP BY ALL
