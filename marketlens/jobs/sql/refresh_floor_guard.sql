WITH built AS (
    SELECT DATE '2026-07-13' AS run_date, report, rank FROM {{main_report_rows run_date=2026-07-13}}
    UNION ALL
    SELECT DATE '2026-07-14', report, rank FROM {{main_report_rows run_date=2026-07-14}}
), floors AS (
    SELECT unnest([DATE '2026-07-13', DATE '2026-07-14']) AS run_date, report,
           unnest([1, production])::BIGINT AS min_rows
    FROM (VALUES ('amazon_return_reasons', 40), ('amazon_return_skus', 900),
                 ('ebay_return_reasons', 20), ('ebay_return_skus', 250)) f(report, production)
), runs AS (
    SELECT run_date, report, count(rank) AS row_count, min_rows, row_count >= min_rows AS passed,
           bool_and(passed) OVER (PARTITION BY run_date) AS published
    FROM floors LEFT JOIN built USING (run_date, report)
    GROUP BY run_date, report, min_rows
)
SELECT *, max(run_date) FILTER (published) OVER (ORDER BY run_date) AS live_date FROM runs
