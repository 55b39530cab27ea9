-- The exact counts that approx_monthly_reach estimates.
SELECT source_name, date_trunc('month', order_date)::DATE AS month, count(*) AS order_lines,
       count(DISTINCT order_id) AS order_count, count(DISTINCT sku) AS sku_count,
       count(DISTINCT nullif(lower(trim(customer_email, ' ')), '')) AS buyer_count
FROM {{completed_lines}} LEFT JOIN order_shipping_billing_detail USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY source_name, ROLLUP (month)
