WITH matches AS (
    SELECT id, ccy, refund, count(l.order_id) AS skus
    FROM {{recent_ebay_returns}} r
    LEFT JOIN (SELECT DISTINCT order_id, item_id, sku FROM order_transaction) l
        ON l.order_id = r.order_id AND l.item_id = r.item
    GROUP BY ALL
)
SELECT ccy, CASE skus WHEN 0 THEN 'unmatched' WHEN 1 THEN 'one_sku' ELSE 'several_skus' END
           AS outcome,
       count(*) AS return_count,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY ccy))::DECIMAL(20,10)::DECIMAL(5,1)
           AS pct_of_count,
       sum(refund)::DECIMAL(18,2) AS refund
FROM matches
GROUP BY ccy, outcome
