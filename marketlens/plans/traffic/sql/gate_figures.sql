-- Each Amazon listing's figures for 2026-06-15 to 06-28, and the first gate they fail.
WITH traffic AS (
    SELECT ref_id AS asin, market_place, sub_source, date >= DATE '2026-06-15' AS is_current,
           min(category_name) AS category_name, min(lower(user_name)) AS owner,
           coalesce(sum(impression), 0) AS impressions, coalesce(sum(click), 0) AS clicks,
           coalesce(sum(conversion), 0) AS conversions, coalesce(sum(session_count), 0) AS sessions,
           coalesce(sum(query_impression), 0) AS query_impressions, min(bsr) AS sales_rank
    FROM traffic_data
    WHERE which_channel = 1 AND date BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'
      AND ref_id IS NOT NULL AND market_place IS NOT NULL AND sub_source IS NOT NULL
    GROUP BY ALL
), offers AS (
    SELECT DISTINCT ref_id AS asin, market_place, sub_source, true AS offered
    FROM {{valid_listings}}
    WHERE which_channel = 1 AND status = 'active' AND quantity > 0
), sales AS (
    SELECT asin, market_place, sub_source, sum(quantity) AS units, sum(revenue) AS revenue,
           count(*) AS order_lines
    FROM {{completed_lines}}
    WHERE which_channel = 1 AND order_date::DATE BETWEEN DATE '2026-06-15' AND DATE '2026-06-28'
    GROUP BY ALL
), returned AS (
    SELECT asin, market_place, sub_source, count(*) AS return_count
    FROM amazon_returns
    WHERE request_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-28'
    GROUP BY ALL
), figures AS (
    SELECT t.*, offered, revenue, order_lines, earlier.sessions AS previous_sessions,
           100 * (t.sessions - earlier.sessions) / nullif(earlier.sessions, 0) AS session_change,
           100 * t.clicks / nullif(t.impressions, 0) AS ctr,
           100 * t.conversions / nullif(t.clicks, 0) AS cvr,
           100 * coalesce(return_count, 0) / nullif(units, 0) AS return_rate,
           t.sales_rank - earlier.sales_rank AS rank_slip
    FROM (FROM traffic WHERE is_current) t
    LEFT JOIN (FROM traffic WHERE NOT is_current) earlier USING (asin, market_place, sub_source)
    LEFT JOIN offers USING (asin, market_place, sub_source)
    LEFT JOIN sales USING (asin, market_place, sub_source)
    LEFT JOIN returned USING (asin, market_place, sub_source)
)
SELECT *, CASE
    WHEN offered IS NULL THEN 'G0'
    WHEN query_impressions < 1000 THEN 'G1'
    WHEN session_change < -15 THEN 'G2'
    WHEN ctr < 100 * sum(clicks) OVER peers / nullif(sum(impressions) OVER peers, 0) THEN 'G3'
    WHEN cvr < 100 * sum(conversions) OVER peers / nullif(sum(clicks) OVER peers, 0) THEN 'G4'
    WHEN return_rate > 5 THEN 'G4.5'
    WHEN rank_slip > 20 THEN 'G5'
END AS gate
FROM figures
WINDOW peers AS (PARTITION BY category_name)
