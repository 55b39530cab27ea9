WITH daily AS (
    SELECT * FROM ppc
    WHERE source = 1 AND record_main_type = 'campaign'
      AND parent_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY ppc_etl_id = max(ppc_etl_id) OVER (PARTITION BY parent_id, snapshot_date)
), activations AS (
    SELECT d.parent_id AS campaign_id, d.snapshot_date - 1 AS changed_at,
           d.record_name AS campaign_name
    FROM daily d
    ASOF JOIN daily earlier
        ON d.parent_id = earlier.parent_id AND d.snapshot_date > earlier.snapshot_date
    WHERE d.record_status = 'active' AND earlier.record_status IS DISTINCT FROM 'active'
)
SELECT a.*, count(DISTINCT date) AS days_with_data,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend,
       coalesce(sum(sales), 0)::DECIMAL(18,2) AS sales
FROM activations a
LEFT JOIN ppc_performance ON source = 1 AND record_type = 'ad' AND parent_id = campaign_id
    AND date BETWEEN changed_at AND changed_at + 7
GROUP BY ALL
