SELECT c.*, campaign_name
FROM {{ad_entity_changes}} c LEFT JOIN {{current_campaigns}} USING (source, parent_id)
WHERE changed_at BETWEEN $run_date - 7 AND $run_date - 1
