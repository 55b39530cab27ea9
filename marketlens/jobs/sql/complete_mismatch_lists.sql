-- Both channels' candidates with their own titles trimmed; no rows if a channel has none.
WITH lists AS (
    SELECT 'amazon' AS channel, asin AS listing_id, * FROM {{amazon_mismatch_candidates}}
    UNION ALL BY NAME
    SELECT 'ebay' AS channel, item_id AS listing_id, * FROM {{ebay_mismatch_candidates}}
)
SELECT channel, rank, sku, listing_id, coalesce(market_place, '') AS marketplace,
       coalesce(regexp_replace(title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS title,
       list_price, list_currency, total_returns, nad_count, pct_nad, nad_refund, ccy, listing_link,
       (nad_count >= 3 AND pct_nad >= 40)::INT AS badge
FROM lists
QUALIFY count(DISTINCT channel) OVER () = 2
