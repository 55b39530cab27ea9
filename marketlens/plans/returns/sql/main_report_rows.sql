-- The rows of the four main reports, each with its reason or SKU as subject.
SELECT 'amazon_return_reasons' AS report, reason AS subject, * FROM {{amazon_return_reasons}}
UNION ALL BY NAME
SELECT 'amazon_return_skus' AS report, sku AS subject, * FROM {{amazon_return_skus}}
UNION ALL BY NAME
SELECT 'ebay_return_reasons' AS report, reason AS subject, * FROM {{ebay_return_reasons}}
UNION ALL BY NAME
SELECT 'ebay_return_skus' AS report, sku AS subject, * FROM {{ebay_return_skus}}
