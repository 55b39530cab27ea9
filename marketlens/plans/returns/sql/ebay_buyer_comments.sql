SELECT id, row_number() OVER (ORDER BY seller_refund_amount::DECIMAL(18,2) DESC, id) AS rank,
       sku, reason, request_date::DATE AS on_date,
       seller_refund_amount::DECIMAL(18,2) AS seller_refund_amount, seller_currency, comments
FROM {{ebay_returns_with_first_sku}}
WHERE replace(comments, ' ', '') <> ''
QUALIFY rank <= 50
