WITH sides (period, is_current, first_day, last_day) AS (
    VALUES ('last_month', true, DATE '2026-06-01', DATE '2026-06-30'),
           ('last_month', false, DATE '2026-05-01', DATE '2026-05-31'),
           ('month_to_date', true, DATE '2026-07-01', DATE '2026-07-13'),
           ('month_to_date', false, DATE '2026-06-01', DATE '2026-06-13')
)
SELECT period, lower(user_name) AS owner, source_name, ss_name, market_place,
       sum(if(is_current, revenue, 0))::DECIMAL(18,2) AS current_revenue,
       sum(if(is_current, 0, revenue))::DECIMAL(18,2) AS previous_revenue,
       current_revenue - previous_revenue AS revenue_change,
       100 * revenue_change / nullif(previous_revenue, 0) AS change_pct
FROM {{completed_lines}} JOIN sides ON order_date::DATE BETWEEN first_day AND last_day
GROUP BY period, owner, source_name, ss_name, market_place
