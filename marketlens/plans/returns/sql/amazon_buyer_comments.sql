SELECT id, row_number() OVER (ORDER BY refunded_amount::DECIMAL(18,2) DESC, id) AS rank,
       sku, asin, base_reason AS reason, request_date AS return_date,
       refunded_amount::DECIMAL(18,2) AS amount, currency, comments
FROM {{recent_amazon_returns}}
WHERE replace(comments, ' ', '') <> ''
QUALIFY rank <= 50
