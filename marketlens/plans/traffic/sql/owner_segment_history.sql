SELECT period_start, owner, segment_name, count(*) AS listing_count
FROM {{segments_with_owner}}
GROUP BY ALL
