SELECT row_number() OVER latest_first AS position,
       (row_number() OVER latest_first + 24) // 25 AS page,
       sku, asin, rank, is_top3, return_count, total_refunded, last_return
FROM {{amazon_return_skus}}
WHERE ccy = 'GBP' AND total_refunded BETWEEN 5 AND 5000 AND return_count >= 1
WINDOW latest_first AS (ORDER BY last_return DESC, rank)
