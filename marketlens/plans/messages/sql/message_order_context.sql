WITH links AS (
    SELECT source, id, order_id FROM support_messages
    WHERE source IN (1, 3) AND order_id IN (SELECT order_id FROM order_transaction)
    UNION
    SELECT m.source, m.id, s.order_id
    FROM support_messages m
    JOIN order_shipping_billing_detail s ON s.ebay_buyer_id = m.sender_id
    JOIN order_transaction l ON l.order_id = s.order_id AND l.item_id = m.item_id
    WHERE m.source = 2
)
SELECT source, id, links.order_id, first_ordered_at AS order_date, order_value,
       (SELECT min(title) FROM {{valid_listings}}
        WHERE title <> '' AND which_channel = m.source
          AND ref_id = CASE m.source WHEN 1 THEN m.asin WHEN 2 THEN m.item_id END) AS listing_title
FROM support_messages m
LEFT JOIN links USING (source, id)
LEFT JOIN {{order_totals}} o ON o.order_id = links.order_id
