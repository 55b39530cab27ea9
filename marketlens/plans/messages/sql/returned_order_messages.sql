SELECT id, order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY date DESC, id DESC) AS position,
       date AS received_at, asin, subject, message_type, is_resolved, message_content
FROM support_messages
WHERE source = 1 AND order_id IN (SELECT order_id FROM {{recent_amazon_returns}})
