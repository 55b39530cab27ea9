SELECT period_start, which_channel, market_place, category_name, segment_name,
       count(*) AS listing_count,
       count(*) FILTER (previous_segment_name <> segment_name) AS moved_in,
       sum(order_lines)::BIGINT AS order_lines, sum(revenue)::DECIMAL(18,2) AS revenue
FROM {{latest_segments}}
GROUP BY ALL
