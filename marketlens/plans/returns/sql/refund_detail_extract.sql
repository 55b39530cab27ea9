WITH posted AS (
    SELECT order_id, item_id, true AS found, min(date) AS first_date
    FROM order_expenses
    WHERE source = 1 AND event = 'RefundEventList'
    GROUP BY order_id, item_id
)
SELECT id, request_date, order_id, sku, asin, currency, reason, status, resolution, qty,
       refunded_amount::DECIMAL(18,2) AS refunded_amount, label_cost::DECIMAL(18,2) AS label_cost,
       found IS NOT NULL AS refund_posted, first_date AS refund_posted_date, comments
FROM {{recent_amazon_returns}}
LEFT JOIN posted USING (order_id, item_id)
