WITH sku_groups AS (
    SELECT [count(DISTINCT fulfilment), count(DISTINCT sub_source_name),
            count(DISTINCT market_place), count(DISTINCT status), count(DISTINCT category)]
               AS distinct_values
    FROM {{recent_amazon_returns}}
    WHERE sku IS NOT NULL
    GROUP BY ccy, sku, asin
), checked AS (
    SELECT unnest(['fulfilment', 'sub_source_name', 'market_place', 'status', 'category'])
               AS column_name,
           unnest(range(1, 6)) AS place
), findings AS (
    SELECT column_name, (SELECT count(*) FROM sku_groups) AS sku_rows,
           (SELECT count(*) FROM sku_groups WHERE distinct_values[place] > 1) AS groups_split
    FROM checked
)
SELECT *, groups_split = 0 AS safe FROM findings
