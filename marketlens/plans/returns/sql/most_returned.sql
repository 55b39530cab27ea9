WITH skus AS (
    SELECT 'amazon_skus' AS list_name, sku, asin, count(*) AS return_count,
           row_number() OVER (ORDER BY count(*) DESC, sku, asin) AS rank
    FROM amazon_returns
    GROUP BY sku, asin
), returned_orders AS (
    SELECT order_id, request_date::DATE AS request_day,
           coalesce(seller_currency, 'UNSPECIFIED') AS ccy, count(*) AS return_count,
           coalesce(sum(seller_refund_amount::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS total_refunded
    FROM ebay_returns
    WHERE res_his_order = 0
    GROUP BY ALL
)
SELECT list_name, rank, sku, asin, order_id, request_day, ccy, return_count, total_refunded
FROM (
    FROM skus
    UNION ALL BY NAME
    SELECT 'ebay_orders' AS list_name, *,
           row_number() OVER (ORDER BY return_count DESC, order_id, request_day, ccy) AS rank
    FROM returned_orders
)
WHERE rank <= 10
