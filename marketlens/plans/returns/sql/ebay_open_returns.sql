SELECT status, seller_currency, count(*) AS return_count, sum(refund)::DECIMAL(18,2) AS refund
FROM {{recent_ebay_returns}}
WHERE status <> 'CLOSED'
GROUP BY ALL
