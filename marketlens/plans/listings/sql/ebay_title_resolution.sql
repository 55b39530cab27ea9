WITH titles AS (
    SELECT which_channel AS channel, market_place, ref_id, wrong_sku,
           if(mapped_sku <> '', mapped_sku, sku) AS sku, trim(title, ' ') AS title,
           regexp_matches(title, '\x{FFFD}|\pL\?\pL') AS garbled
    FROM listing_data
    WHERE trim(title, ' ') <> ''
), good AS (
    SELECT * FROM titles WHERE wrong_sku = 0
), offers AS (
    SELECT item_id, sku, [
        (SELECT min(title) FROM good WHERE channel = 2 AND ref_id = item_id AND NOT garbled),
        (SELECT min(title) FROM good WHERE channel = 1 AND market_place = 'UK' AND sku = s.sku),
        (SELECT min(title) FROM good WHERE channel = 2 AND sku = s.sku AND NOT garbled),
        (SELECT min(title) FROM good WHERE channel = 1 AND sku = s.sku),
        (SELECT min(title) FROM good WHERE channel = 2 AND ref_id = item_id AND garbled),
        (SELECT min(nullif(trim(item_title, ' '), '')) FROM order_transaction WHERE sku = s.sku),
        (SELECT min(title) FROM titles WHERE channel = 2 AND ref_id = item_id AND wrong_sku = 1)
    ] AS offered
    FROM (SELECT DISTINCT item_id, sku FROM order_transaction WHERE source_name = 'EBAY') s
    WHERE item_id IS NOT NULL AND sku IS NOT NULL
), chosen AS (
    SELECT *, list_position([title IS NOT NULL FOR title IN offered], true) AS place FROM offers
)
SELECT item_id, sku, offered[place] AS title,
       coalesce(['own', 'amazon_uk', 'ebay_sibling', 'amazon_any', 'own_corrupted', 'order_line',
                 'flagged'][place], 'none') AS title_source
FROM chosen
