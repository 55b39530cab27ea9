WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY ccy, sku, asin, base_reason) AS reason_votes,
           count(market_place) OVER (PARTITION BY ccy, sku, asin, market_place) AS market_votes
    FROM {{recent_amazon_returns}}
    WHERE sku IS NOT NULL
), totals AS (
    SELECT ccy, sku, asin, count(*) AS return_count, sum(refund)::DECIMAL(18,2) AS total_refunded,
           if(asin IS NULL, NULL, first(base_reason ORDER BY reason_votes DESC, base_reason))
               AS top_reason,
           coalesce(sum(qty), 0)::BIGINT AS units,
           first(market_place ORDER BY market_votes DESC, market_place) AS marketplace,
           strftime(max(request_date), '%Y-%m-%d') AS last_return
    FROM voted
    GROUP BY ccy, sku, asin
)
SELECT *, row_number() OVER by_refund AS rank, row_number() OVER by_refund <= 3 AS is_top3
FROM totals
WINDOW by_refund AS (PARTITION BY ccy ORDER BY total_refunded DESC, return_count DESC, sku, asin)
