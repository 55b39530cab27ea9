-- Each order's value, earliest date and first line, over lines of any status.
SELECT order_id, coalesce(sum(order_total::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS order_value,
       min(order_date) AS first_ordered_at,
       first(COLUMNS(['order_date', 'ss_name', 'market_place', 'order_status'])
             ORDER BY order_item_info)
FROM order_transaction
GROUP BY order_id
