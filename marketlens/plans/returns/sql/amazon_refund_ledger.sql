WITH postings AS (
    SELECT order_id, item_id, coalesce(currency, 'UNSPECIFIED') AS ccy, charge_type AS kind,
           coalesce(amount::DECIMAL(18,2), 0) AS booked
    FROM order_expenses
    WHERE source = 1 AND event = 'RefundEventList'
), items AS (
    SELECT order_id, item_id, count(*) AS return_count FROM amazon_returns GROUP BY ALL
)
SELECT order_id, item_id, ccy, return_count,
       sum(if(kind ^@ 'Principal', booked, 0))::DECIMAL(18,2) AS principal,
       sum(if(kind ^@ 'Tax', booked, 0))::DECIMAL(18,2) AS tax,
       sum(if(kind ^@ 'Commission', booked, 0))::DECIMAL(18,2) AS commission,
       sum(if(kind ^@ 'RefundCommission', booked, 0))::DECIMAL(18,2) AS refund_fee,
       sum(if(kind ^@ 'DigitalServicesFee', booked, 0))::DECIMAL(18,2) AS digital_services_fee,
       coalesce(sum(booked), 0)::DECIMAL(18,2) AS net_total,
       -(principal + tax) AS refunded_to_buyer
FROM items LEFT JOIN postings USING (order_id, item_id)
GROUP BY order_id, item_id, ccy, return_count
