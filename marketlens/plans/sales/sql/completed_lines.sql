-- Completed order lines with their currency, revenue in cents and listing.
SELECT *, coalesce(order_total::DECIMAL(18,2), 0) AS revenue,
       CASE WHEN market_place IS NULL THEN 'UNSPECIFIED' WHEN market_place = 'UK' THEN 'GBP'
            WHEN market_place = 'US' THEN 'USD' WHEN market_place = 'Canada' THEN 'CAD'
            ELSE 'EUR' END AS ccy,
       CASE source_name WHEN 'AMAZON' THEN 1 WHEN 'EBAY' THEN 2 WHEN 'SHOPIFY' THEN 3 END
           AS which_channel,
       CASE which_channel WHEN 1 THEN asin WHEN 2 THEN item_id WHEN 3 THEN product_id END AS ref_id,
       order_sub_source AS sub_source
FROM order_transaction
WHERE order_status = 'Completed'
