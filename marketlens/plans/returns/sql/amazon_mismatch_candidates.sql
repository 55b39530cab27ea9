WITH marked AS (
    SELECT *, reason = 'AMZ-PG-BAD-DESC' AS signal,
           count(*) OVER (PARTITION BY sku, asin, market_place) AS total_returns
    FROM {{recent_amazon_returns}}
), counted AS (
    SELECT sku, asin, market_place, max(currency) AS ccy,
           count(DISTINCT currency) > 1 AS mixed_ccy, total_returns, count(*) AS nad_count,
           (100 * count(*) / total_returns)::DECIMAL(20,10)::DECIMAL(5,1) AS pct_nad,
           sum(refund)::DECIMAL(18,2) AS nad_refund
    FROM marked
    WHERE signal
    GROUP BY sku, asin, market_place, total_returns
), offers AS (
    SELECT ref_id AS asin, market_place, arg_min(details, preference) AS best
    FROM {{valid_listing_details}}
    WHERE which_channel = 1
    GROUP BY ALL
)
SELECT c.*, best.*, 'https://amazon.example/dp/' || asin AS listing_link,
       row_number() OVER (ORDER BY pct_nad DESC, nad_count DESC, sku, asin, market_place) AS rank
FROM counted c
LEFT JOIN offers USING (asin, market_place)
