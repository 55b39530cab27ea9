WITH runs AS (
    SELECT DATE '2026-07-07' AS run_date, *
    FROM {{main_report_rows run_date=2026-07-07 loaded_by=2026-07-07}}
    UNION ALL
    SELECT DATE '2026-07-14', * FROM {{main_report_rows run_date=2026-07-14}}
), delivered AS (
    SELECT * FROM runs
    WHERE report IN ('amazon_return_skus', 'ebay_return_skus')
    QUALIFY count(DISTINCT report) OVER (PARTITION BY run_date) = 2
)
SELECT report, ccy, sku, asin, arg_max(return_count, run_date) AS return_count,
       arg_max(total_refunded, run_date) AS total_refunded,
       min(run_date) AS created_on, max(run_date) AS updated_on
FROM delivered
GROUP BY ALL
