WITH amounts AS (
    SELECT report, ccy, 1 AS report_row, total_refunded AS reported, 0 AS recorded
    FROM {{main_report_rows}}
    UNION ALL
    SELECT 'amazon_return_reasons', ccy, 0, 0, refund FROM {{recent_amazon_returns}}
    UNION ALL
    SELECT 'amazon_return_skus', ccy, 0, 0, refund FROM {{recent_amazon_returns}}
    WHERE sku IS NOT NULL
    UNION ALL
    SELECT unnest(['ebay_return_reasons', 'ebay_return_skus']), ccy, 0, 0, refund
    FROM {{recent_ebay_returns}}
)
SELECT report, ccy, sum(report_row)::BIGINT AS report_rows,
       sum(reported)::DECIMAL(18,2) AS report_total, sum(recorded)::DECIMAL(18,2) AS source_total,
       report_total - source_total AS difference,
       abs(difference) <= if(report = 'ebay_return_skus', 0.005 * report_rows, 0) AS passed
FROM amounts
GROUP BY report, ccy
