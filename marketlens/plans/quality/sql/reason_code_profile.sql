WITH documented AS (
    SELECT unnest(['NO_REASON_GIVEN', 'NOT_AS_DESCRIBED', 'UNWANTED_ITEM', 'NOT_COMPATIBLE',
                   'QUALITY_UNACCEPTABLE', 'UNDELIVERABLE_UNKNOWN', 'DEFECTIVE']) AS code
), used AS (
    SELECT reason AS code, count(*) AS n,
           sum(refunded_amount::DECIMAL(18,2)) FILTER (currency = 'GBP') AS pounds
    FROM amazon_returns
    WHERE reason IS NOT NULL
    GROUP BY reason
), codes AS (
    SELECT *, regexp_replace(code, '^CR-', '') AS base_code
    FROM used FULL JOIN documented USING (code)
)
SELECT code, base_code, coalesce(n, 0) AS return_count,
       coalesce(pounds, 0)::DECIMAL(18,2) AS gbp_refund,
       CASE WHEN base_code NOT IN (SELECT code FROM documented) THEN 'undocumented'
            WHEN count(n) OVER (PARTITION BY base_code) = 0 THEN 'unused'
            ELSE 'documented' END AS status,
       count(n) OVER (PARTITION BY base_code) > 1 AS prefix_twin
FROM codes
