WITH shares AS (
    SELECT r.*, coalesce(l.sku, '(UNATTRIBUTED — no matching order line)') AS sku,
           count(*) OVER (PARTITION BY r.id) AS parts
    FROM {{recent_ebay_returns}} r
    LEFT JOIN (SELECT DISTINCT order_id, item_id, sku FROM order_transaction) l
        ON l.order_id = r.order_id AND l.item_id = r.item
), voted AS (
    SELECT *, count(*) OVER (PARTITION BY ccy, sku, reason) AS reason_votes,
           count(market_place_code) OVER (PARTITION BY ccy, sku, market_place_code) AS market_votes
    FROM shares
), totals AS (
    SELECT ccy, sku, count(DISTINCT id) AS return_count,
           coalesce(sum((seller_refund_amount / parts)::DECIMAL(26,8)), 0)::DECIMAL(18,2)
               AS total_refunded,
           first(reason ORDER BY reason_votes DESC, reason) AS top_reason,
           coalesce(sum((return_qty / parts)::DECIMAL(26,8)), 0)::DECIMAL(18,1) AS units,
           first(market_place_code ORDER BY market_votes DESC, market_place_code) AS marketplace,
           strftime(max(request_date), '%Y-%m-%d') AS last_return
    FROM voted
    GROUP BY ccy, sku
)
SELECT *, row_number() OVER by_refund AS rank, row_number() OVER by_refund <= 3 AS is_top3
FROM totals
WINDOW by_refund AS (PARTITION BY ccy ORDER BY total_refunded DESC, return_count DESC, sku)
