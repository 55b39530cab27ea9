SELECT coalesce(carrier_charge_currency, 'UNSPECIFIED') AS ccy, carrier_name, shipping_country,
       count(*) AS order_count, count(*) - count(carrier_charge) AS uncosted_orders,
       coalesce(sum(carrier_charge::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS total_charge
FROM order_shipping_billing_detail
WHERE order_id IN (SELECT order_id FROM {{completed_lines}})
GROUP BY ALL
