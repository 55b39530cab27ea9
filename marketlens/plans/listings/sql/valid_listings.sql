-- Listing rows whose SKU is not flagged as wrong, with any manual correction applied.
SELECT *, if(mapped_sku <> '', mapped_sku, sku) AS resolved_sku,
       is_parent IS DISTINCT FROM 1 AS sellable
FROM listing_data
WHERE wrong_sku = 0
