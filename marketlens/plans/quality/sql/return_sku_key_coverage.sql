WITH recent AS {{recent_amazon_returns}},
counted AS (
    SELECT 'sku' AS key_name, count(DISTINCT sku) AS distinct_keys,
           count(DISTINCT sku) FILTER (sku IN (SELECT sku FROM order_transaction)) AS found_keys
    FROM recent
    UNION ALL
    SELECT 'asin', count(DISTINCT asin),
           count(DISTINCT asin) FILTER (asin IN (SELECT asin FROM order_transaction))
    FROM recent
    UNION ALL
    SELECT 'order_id', count(DISTINCT order_id),
           count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM order_transaction))
    FROM recent
)
SELECT *, (100 * found_keys / nullif(distinct_keys, 0))::DECIMAL(20,10)::DECIMAL(5,1) AS pct_found,
       coalesce(pct_found >= 90, false) AS trustworthy
FROM counted
