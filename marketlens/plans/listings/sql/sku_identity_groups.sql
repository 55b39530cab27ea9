-- The full transitive closure of the links.
WITH RECURSIVE spellings AS (
    SELECT * FROM (
        SELECT id, if(which_channel = 1, ref_id, NULL) AS asin, unnest([sku, mapped_sku]) AS sku
        FROM {{valid_listings}}
        WHERE sellable
    ) WHERE sku <> ''
), links AS (
    SELECT a.sku, b.sku AS other FROM spellings a JOIN spellings b USING (id)
    UNION
    SELECT a.sku, b.sku FROM spellings a JOIN spellings b USING (asin)
), reachable AS (
    SELECT sku, other FROM links
    UNION
    SELECT r.sku, l.other FROM reachable r JOIN links l ON l.sku = r.other
)
SELECT r.sku, min(other) AS group_sku, count(*) AS group_size, count(s.sku) AS stocked_skus,
       if(count(s.sku) = 1, min(s.sku), NULL) AS inventory_sku
FROM reachable r LEFT JOIN (SELECT DISTINCT sku FROM inv_final_stock) s ON s.sku = r.other
GROUP BY r.sku
