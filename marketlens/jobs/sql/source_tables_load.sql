WITH loaded AS (
    SELECT 'amazon_returns' AS table_name, request_date AS dated, refunded_amount AS amount
    FROM amazon_returns
    UNION ALL
    SELECT 'ebay_returns', request_date::DATE, seller_refund_amount FROM ebay_returns
    UNION ALL
    SELECT 'order_transaction', order_date::DATE, order_total FROM order_transaction
)
SELECT table_name, date_trunc('month', dated)::DATE AS month, count(*) AS row_count,
       count(*) - count(TRY_CAST(amount AS DECIMAL(18,2))) AS missing_amounts,
       min(dated) AS first_day, max(dated) AS last_day
FROM loaded
GROUP BY ALL
