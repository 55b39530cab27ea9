SELECT which_channel_name, market_place, count(*) AS total_rows,
       count(DISTINCT ref_id) AS distinct_listings
FROM {{valid_listings}}
WHERE is_child = 1
GROUP BY ALL
