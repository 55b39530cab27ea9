SELECT ref_id, which_channel, market_place, sub_source, category_name, owner,
       previous_segment_name, revenue,
       row_number() OVER (
           PARTITION BY market_place ORDER BY revenue DESC, ref_id, which_channel, sub_source
       ) AS rank
FROM {{latest_segments}}
WHERE segment_name = 'Champions'
