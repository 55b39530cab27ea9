WITH main AS {{main_report_rows}},
lists AS (
    SELECT 'amazon_mismatch_candidates' AS report, ccy, rank, sku, nad_count, nad_refund
    FROM {{amazon_mismatch_candidates}}
    UNION ALL
    SELECT 'ebay_mismatch_candidates', ccy, rank, sku, nad_count, nad_refund
    FROM {{ebay_mismatch_candidates}}
), built AS (
    SELECT report, ccy, rank, subject, return_count, total_refunded AS refund FROM main
    UNION ALL
    SELECT * FROM lists WHERE (SELECT count(DISTINCT report) FROM lists) = 2
)
SELECT *, $run_date AS generated_on FROM built WHERE (SELECT count(DISTINCT report) FROM main) = 4
