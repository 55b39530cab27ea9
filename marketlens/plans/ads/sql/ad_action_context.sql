WITH observed AS (
    SELECT a.*, a.action_datetime::DATE - p.date AS days_back,
           impressions, clicks, spend, sales, orders
    FROM {{ad_automation_history}} a
    LEFT JOIN ppc_performance p
      ON p.source = a.source AND p.parent_id = a.parent_id
     AND a.action_datetime::DATE - p.date BETWEEN 1 AND 30
     AND CASE WHEN a.child_id = '0'
              THEN p.source = 1 AND record_type = 'ad'
                   OR p.source IN (2, 3) AND record_type = 'campaign'
              ELSE record_type = 'ad' AND p.child_id = a.child_id END
)
SELECT source, parent_id, child_id, action_type, status, action_datetime, rule_triggered,
       coalesce(sum(impressions), 0)::BIGINT AS impressions_30d,
       coalesce(sum(clicks), 0)::BIGINT AS clicks_30d,
       coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend_30d,
       coalesce(sum(sales), 0)::DECIMAL(18,2) AS sales_30d,
       coalesce(sum(orders), 0)::DECIMAL(18,2) AS orders_30d,
       coalesce(sum(impressions) FILTER (days_back <= 7), 0)::BIGINT AS impressions_7d,
       coalesce(sum(clicks) FILTER (days_back <= 7), 0)::BIGINT AS clicks_7d,
       coalesce(sum(spend) FILTER (days_back <= 7), 0)::DECIMAL(18,2) AS spend_7d,
       coalesce(sum(sales) FILTER (days_back <= 7), 0)::DECIMAL(18,2) AS sales_7d,
       coalesce(sum(orders) FILTER (days_back <= 7), 0)::DECIMAL(18,2) AS orders_7d
FROM observed
GROUP BY ALL
