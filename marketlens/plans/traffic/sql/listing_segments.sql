SELECT * EXCLUDE (owner) FROM {{segments_with_owner}}
