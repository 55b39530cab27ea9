-- The latest period's listings with their sales and their segment in the period before.
WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY period_start DESC) AS age FROM {{segments_with_owner}}
), sales AS (
    SELECT ref_id, which_channel, market_place, sub_source, count(*) AS n, sum(revenue) AS earned
    FROM {{completed_lines}}
    WHERE order_date::DATE - (SELECT max(period_start) FROM aged) BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT latest.*, earlier.segment_name AS previous_segment_name, coalesce(n, 0) AS order_lines,
       coalesce(earned, 0)::DECIMAL(18,2) AS revenue
FROM (FROM aged WHERE age = 1) latest
LEFT JOIN (FROM aged WHERE age = 2) earlier USING (ref_id, which_channel, market_place, sub_source)
LEFT JOIN sales USING (ref_id, which_channel, market_place, sub_source)
