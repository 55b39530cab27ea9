-- Every change of an Amazon entity's status or bid from one of its extracts to the next.
WITH daily AS (
    SELECT *, (sub_source_id, marketplace_id, record_main_type, parent_id, child_id) AS entity
    FROM ppc
    WHERE source = 1 AND snapshot_date IS NOT NULL
    QUALIFY ppc_etl_id = max(ppc_etl_id) OVER (PARTITION BY entity, snapshot_date)
), fields AS (
    SELECT *, 'status' AS field, record_status AS new_value FROM daily
    WHERE record_main_type IN ('campaign', 'ad_group', 'ad')
    UNION ALL
    SELECT *, 'bid', bid::VARCHAR FROM daily WHERE record_main_type IN ('campaign', 'ad_group')
)
SELECT source, sub_source_id, marketplace_id, record_main_type, parent_id, child_id, field,
       snapshot_date - 1 AS changed_at, lag(new_value) OVER history AS old_value, new_value,
       if(field = 'bid', bid - lag(bid) OVER history, NULL)::DECIMAL(18,2) AS bid_change
FROM fields
WINDOW history AS (PARTITION BY entity, field ORDER BY snapshot_date)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
