SELECT order_item_info, l.order_id, sku, order_date, s.order_id IS NOT NULL AS has_shipping,
       customer_first_name, customer_last_name, carrier_name, tracking_number, shipment_status,
       shipping_city, shipping_country
FROM {{completed_lines}} l
LEFT JOIN order_shipping_billing_detail s ON s.order_id = l.order_id
