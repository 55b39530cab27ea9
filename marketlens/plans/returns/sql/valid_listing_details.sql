-- Valid listing rows, numbered in the order in which they are preferred as context.
SELECT which_channel, ref_id, market_place, resolved_sku,
       {title: title, list_price: price::DECIMAL(18,2), list_currency: currency,
        product_type: product_type} AS details,
       row_number() OVER (
           ORDER BY is_child DESC, price::DECIMAL(18,2) DESC, title, currency, product_type
       ) AS preference
FROM {{valid_listings}}
