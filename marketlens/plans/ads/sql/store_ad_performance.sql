WITH campaigns AS (
    SELECT source, parent_id, record_subtype AS campaign_type, bidding_strategy
    FROM ppc
    WHERE record_main_type = 'campaign'
    QUALIFY ppc_etl_id = max(ppc_etl_id) OVER (PARTITION BY source, parent_id)
), totals AS (
    SELECT source, ss_name, marketplace, campaign_type, bidding_strategy,
           count(DISTINCT parent_id) AS campaign_count,
           coalesce(sum(COLUMNS(['impressions', 'clicks'])), 0)::BIGINT,
           coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend,
           coalesce(sum(sales), 0)::DECIMAL(18,2) AS sales,
           coalesce(sum(orders), 0)::DECIMAL(18,2) AS orders
    FROM ppc_performance LEFT JOIN campaigns USING (source, parent_id)
    WHERE date >= $run_date - 30 AND date < $run_date
      AND (source = 1 AND record_type = 'ad' OR source IN (2, 3) AND record_type = 'campaign')
    GROUP BY source, ss_name, marketplace, campaign_type, bidding_strategy
)
SELECT *, 100 * spend / nullif(sales, 0) AS acos, sales / nullif(spend, 0) AS roas FROM totals
