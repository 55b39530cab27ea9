WITH runs AS (
    SELECT 'old' AS run, * FROM {{amazon_return_skus run_date=2026-07-07 loaded_by=2026-07-07}}
    UNION ALL
    SELECT 'new', * FROM {{amazon_return_skus}}
), cells AS (
    SELECT run, ccy, sku, asin,
           unnest(['return_count', 'total_refunded', 'top_reason', 'units', 'marketplace',
                   'last_return', 'rank']) AS column_name,
           unnest([return_count::VARCHAR, total_refunded::VARCHAR, top_reason, units::VARCHAR,
                   marketplace, last_return, rank::VARCHAR]) AS cell
    FROM runs
)
SELECT ccy, sku, asin, 'changed' AS change, column_name,
       max(cell) FILTER (run = 'old') AS old_value, max(cell) FILTER (run = 'new') AS new_value,
       column_name = 'rank' AS allowed
FROM cells
GROUP BY ccy, sku, asin, column_name
HAVING count(*) = 2 AND old_value IS DISTINCT FROM new_value
UNION ALL
SELECT ccy, sku, asin, if(max(run) = 'new', 'added', 'removed'), NULL, NULL, NULL, false
FROM runs
GROUP BY ccy, sku, asin
HAVING count(*) = 1
