SELECT report, ccy, reason, return_count, total_refunded, rank, DATE '2026-07-07' AS generated_on
FROM {{main_report_rows run_date=2026-07-07 loaded_by=2026-07-07}}
WHERE report IN ('amazon_return_reasons', 'ebay_return_reasons')
