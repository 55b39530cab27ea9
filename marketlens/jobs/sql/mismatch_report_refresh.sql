WITH earlier AS {{complete_mismatch_lists run_date=2026-06-14}},
today AS {{complete_mismatch_lists run_date=2026-07-14}},
titled AS (SELECT * FROM earlier WHERE title <> '')
SELECT * REPLACE (coalesce(
    (SELECT arg_max(e.title, e.rank) FROM titled e WHERE e.channel = t.channel AND e.sku = t.sku),
    (SELECT arg_min(e.title, e.rank) FROM titled e
     WHERE e.channel = t.channel AND e.listing_id = t.listing_id),
    t.title
) AS title)
FROM today t
UNION ALL
SELECT * FROM earlier WHERE NOT EXISTS (FROM today)
