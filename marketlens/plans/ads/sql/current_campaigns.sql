-- The last row loaded for each campaign.
SELECT source, parent_id, true AS has_campaign, record_name AS campaign_name,
       record_subtype AS campaign_type, record_status AS campaign_status
FROM ppc
WHERE record_main_type = 'campaign'
QUALIFY ppc_etl_id = max(ppc_etl_id) OVER (PARTITION BY source, parent_id)
