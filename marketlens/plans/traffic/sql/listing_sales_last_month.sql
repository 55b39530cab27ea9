-- Revenue and lines per listing in the month before the run date.
SELECT ref_id, which_channel, market_place, sub_source, sum(revenue)::DECIMAL(18,2) AS revenue,
       count(*) AS order_lines
FROM {{completed_lines}}
WHERE which_channel IS NOT NULL AND date_trunc('month', order_date) = DATE '2026-06-01'
GROUP BY ALL
