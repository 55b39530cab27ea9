WITH checked AS (
    SELECT 'amazon_returns' AS table_name, id, order_id, item_id::VARCHAR AS item,
           request_date::TIMESTAMP AS dated
    FROM amazon_returns
    UNION ALL
    SELECT 'ebay_returns', id, order_id, item_id::VARCHAR, request_date
    FROM ebay_returns WHERE res_his_order = 0
    UNION ALL
    SELECT 'order_transaction', order_item_info, order_id, sku, order_date FROM order_transaction
), judged AS (
    SELECT *, order_id IS NOT NULL AND item IS NOT NULL AS keyed,
           dated < lag(dated IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY id) AS falls
    FROM checked
), counted AS (
    SELECT table_name, count(id) AS row_count,
           count(*) FILTER (keyed) - count(DISTINCT (order_id, item)) FILTER (keyed) AS repeats,
           count(id) FILTER (NOT keyed OR dated IS NULL) AS lacking,
           count(*) FILTER (falls) AS descents
    FROM (SELECT unnest(['amazon_returns', 'ebay_returns', 'order_transaction']) AS table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name
), findings AS (
    SELECT table_name, unnest(['row_floor', 'unique_key', 'required', 'date_order']) AS check_name,
           row_count,
           unnest([greatest(100 - row_count, 0), repeats, lacking, descents]) AS violations
    FROM counted
)
SELECT *, violations = 0 AS passed FROM findings
