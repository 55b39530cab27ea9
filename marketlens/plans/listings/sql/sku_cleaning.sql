SELECT resolved_sku, a.base AS by_allowlist, s.base AS by_segments
FROM {{allowlist_passes}} a JOIN {{segment_rule_results}} s ON spelling = resolved_sku
WHERE pass = 2
