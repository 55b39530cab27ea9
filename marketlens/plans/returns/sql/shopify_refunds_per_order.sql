SELECT order_id, ccy, count(*) AS refund_events, count(*) > 1 AS repeated,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_refunded, max(return_date) AS last_refund,
       order_value, 100 * total_refunded / nullif(order_value, 0) AS refunded_pct
FROM {{returns_of_all_channels}}
LEFT JOIN {{order_totals}} USING (order_id)
WHERE channel = 'shopify' AND order_id IS NOT NULL
GROUP BY order_id, ccy, order_value
