WITH logged AS (
    SELECT ppc_etl_id, source, parent_id, child_id, unnest(automation_log, recursive := true),
           generate_subscripts(automation_log, 1) AS place
    FROM ppc
)
SELECT source, parent_id, child_id, action_type, status, action_datetime, rule_triggered,
       old_value, new_value,
       TRY_CAST(regexp_extract(new_value, '^-?\d{1,8}(\.\d+)?$') AS DECIMAL(18,2))
           - TRY_CAST(regexp_extract(old_value, '^-?\d{1,8}(\.\d+)?$') AS DECIMAL(18,2))
           AS value_change,
       applied_by IS NOT DISTINCT FROM '0' AS automated, campaign_name
FROM logged LEFT JOIN {{current_campaigns}} USING (source, parent_id)
WHERE action_datetime >= $run_date - 7 AND action_datetime < $run_date
QUALIFY row_number() OVER (
    PARTITION BY source, parent_id, child_id, action_type, status, action_datetime
    ORDER BY ppc_etl_id DESC, place DESC
) = 1
