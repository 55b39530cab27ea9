WITH at_levels AS (
    SELECT 'ad_group' AS level, child_id AS group_id, NULL AS asset_id, *
    FROM {{ad_rows}} WHERE record_type = 'ad'
    UNION ALL
    SELECT unnest(['asset_group', 'asset']), parent_id, unnest([NULL, record_id]), *
    FROM {{ad_rows}} WHERE record_type = 'asset'
), described AS (
    SELECT *, if(
        level = 'asset',
        (SELECT max(ppc_etl_id) FROM ppc e WHERE e.source = a.source AND record_main_type = level
            AND e.parent_id = group_id AND e.child_id = asset_id),
        (SELECT max(ppc_etl_id) FROM ppc e WHERE e.source = a.source AND record_main_type = level
            AND e.child_id = group_id)
    ) AS ppc_etl_id
    FROM at_levels a
)
SELECT level, d.source, marketplace, group_id, asset_id, record_name, record_subtype, record_status,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DECIMAL(18,2) AS spend, sum(sales)::DECIMAL(18,2) AS sales,
       sum(orders)::DECIMAL(18,2) AS orders,
       100 * sum(spend) / nullif(sum(sales), 0) AS acos,
       sum(sales) / nullif(sum(spend), 0) AS roas
FROM described d LEFT JOIN ppc USING (ppc_etl_id)
GROUP BY ALL
