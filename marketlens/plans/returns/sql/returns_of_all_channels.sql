-- Every return, with its amount in cents and its quantity unrounded.
SELECT * REPLACE (amount::DECIMAL(18,2) AS amount), coalesce(currency, 'UNSPECIFIED') AS ccy
FROM (
    SELECT 'amazon' AS channel, id, request_date AS return_date, order_id, sub_source,
           reason AS raw_reason, regexp_replace(reason, '^CR-', '') AS reason, currency,
           refunded_amount AS amount, qty::DECIMAL(28,10) AS quantity
    FROM amazon_returns
    UNION ALL
    SELECT 'ebay', id, request_date::DATE, order_id, sub_source, reason, reason, seller_currency,
           seller_refund_amount, return_qty::DECIMAL(28,10)
    FROM ebay_returns WHERE res_his_order = 0
    UNION ALL
    SELECT 'shopify', id, date, order_id, sub_source, NULL, NULL, currency, abs(amount), 0
    FROM order_expenses WHERE source = 3 AND type = 'refund' AND test = 0
)
