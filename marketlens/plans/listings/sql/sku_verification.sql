WITH cleaned AS {{sku_cleaning}},
candidates AS (
    SELECT resolved_sku, unnest([resolved_sku, by_segments]) AS candidate FROM cleaned
    UNION
    SELECT resolved_sku, base FROM {{allowlist_passes}}
    UNION
    SELECT resolved_sku, base FROM cleaned JOIN {{segment_rule_results}} ON spelling = by_allowlist
), checked AS (
    SELECT *, trim(resolved_sku, E' \t\r\n') ^@ 'amzn.gr.' AS is_alias,
           NOT is_alias AND candidate IN (SELECT sku FROM inv_final_stock) AS found
    FROM candidates
)
SELECT resolved_sku,
       first(candidate ORDER BY length(candidate) DESC, candidate) FILTER (found) AS base_sku,
       CASE WHEN is_alias THEN 'alias'
            WHEN bool_or(found AND candidate = resolved_sku) THEN 'exact'
            ELSE ['unmatched', 'cleaned', 'ambiguous'][least(count(*) FILTER (found), 2) + 1]
       END AS status,
       (count(*) FILTER (found))::INT AS match_count
FROM checked
GROUP BY resolved_sku, is_alias
