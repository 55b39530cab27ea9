SELECT * EXCLUDE (source) FROM {{ad_entity_changes}}
