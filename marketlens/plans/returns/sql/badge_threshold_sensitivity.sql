WITH candidates AS (
    SELECT 'amazon' AS channel, nad_count, pct_nad FROM {{amazon_mismatch_candidates}}
    UNION ALL
    SELECT 'ebay', nad_count, pct_nad FROM {{ebay_mismatch_candidates}}
), grid AS (
    SELECT *, unnest([0, 20, 40, 60]) AS min_pct
    FROM (
        SELECT *, unnest([1, 2, 3, 5]) AS min_count
        FROM (SELECT unnest(['amazon', 'ebay']) AS channel)
    )
)
SELECT g.channel, min_count, min_pct, count(c.channel) AS badged
FROM grid g
LEFT JOIN candidates c ON c.channel = g.channel AND nad_count >= min_count AND pct_nad >= min_pct
GROUP BY ALL
