-- Recent eBay returns with the smallest SKU sold under their order item.
SELECT r.*, l.sku
FROM {{recent_ebay_returns}} r
LEFT JOIN (SELECT order_id, item_id, min(sku) AS sku FROM order_transaction GROUP BY ALL) l
    ON l.order_id = r.order_id AND l.item_id = r.item
