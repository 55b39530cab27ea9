SELECT base_reason AS reason, count(*) AS return_count, count(DISTINCT sku) AS skus_affected,
       (count(*) / nullif(count(DISTINCT sku), 0))::DECIMAL(28,9)::DECIMAL(18,2) AS returns_per_sku,
       sum(refund)::DECIMAL(18,2) AS refund
FROM {{recent_amazon_returns}}
WHERE currency = 'GBP'
GROUP BY base_reason
