SELECT id, row_number() OVER (ORDER BY request_date DESC NULLS LAST, id DESC) AS position,
       order_id, request_date, reason, comments, return_qty,
       seller_refund_amount::DECIMAL(18,2) AS seller_refund_amount, seller_currency,
       market_place_code
FROM ebay_returns
WHERE res_his_order = 0
