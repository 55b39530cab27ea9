WITH reasons AS (
    SELECT ccy, base_reason AS reason, count(*) AS n, sum(refund) AS refunded,
           coalesce(sum(qty), 0) AS units, max(request_date) AS latest
    FROM {{recent_amazon_returns}}
    GROUP BY ccy, base_reason
)
SELECT ccy, reason, n AS return_count,
       (100 * n / sum(n) OVER (PARTITION BY ccy))::DECIMAL(20,10)::DECIMAL(5,1) AS pct_of_count,
       refunded::DECIMAL(18,2) AS total_refunded, units::BIGINT AS units,
       strftime(latest, '%Y-%m-%d') AS last_return,
       row_number() OVER (PARTITION BY ccy ORDER BY refunded DESC, reason NULLS LAST) AS rank,
       rank <= 3 AS is_top3
FROM reasons
