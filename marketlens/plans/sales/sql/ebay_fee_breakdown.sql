WITH products AS (
    SELECT order_id, item_id, count(*) OVER (PARTITION BY order_id) AS parts
    FROM (SELECT DISTINCT order_id, item_id FROM order_transaction WHERE source_name = 'EBAY')
), shares AS (
    SELECT p.item_id, ccy, transaction_type, fee_type, booking_entry,
           coalesce(fee / parts, 0)::DECIMAL(26,8) AS share
    FROM {{ledger_entries}} JOIN products p USING (order_id)
    WHERE source = 2
)
SELECT item_id, ccy, transaction_type, fee_type,
       sum(if(booking_entry = 'DEBIT', share, 0))::DECIMAL(18,2) AS debit_fee,
       sum(if(booking_entry = 'CREDIT', share, 0))::DECIMAL(18,2) AS credit_fee,
       sum(if(booking_entry IN ('DEBIT', 'CREDIT'), 0, share))::DECIMAL(18,2) AS unbooked_fee,
       debit_fee - credit_fee AS net_fee
FROM shares
GROUP BY item_id, ccy, transaction_type, fee_type
