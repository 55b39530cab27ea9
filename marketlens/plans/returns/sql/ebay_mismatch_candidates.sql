WITH marked AS (
    SELECT *, reason = 'NOT_AS_DESCRIBED' AS signal,
           count(*) OVER (PARTITION BY sku, item, ccy) AS total_returns
    FROM {{ebay_returns_with_first_sku}}
    WHERE sku IS NOT NULL
), counted AS (
    SELECT sku, item AS item_id, ccy, total_returns, count(*) AS nad_count,
           (100 * count(*) / total_returns)::DECIMAL(20,10)::DECIMAL(5,1) AS pct_nad,
           sum(refund)::DECIMAL(18,2) AS nad_refund
    FROM marked
    WHERE signal
    GROUP BY sku, item, ccy, total_returns
), offers AS (
    SELECT resolved_sku AS sku, arg_min(details, preference) AS best
    FROM {{valid_listing_details}}
    WHERE which_channel = 2
    GROUP BY ALL
)
SELECT c.*, best.*, 'https://ebay.example/itm/' || item_id AS listing_link,
       row_number() OVER (ORDER BY pct_nad DESC, nad_count DESC, sku, item_id, ccy) AS rank
FROM counted c
LEFT JOIN offers USING (sku)
