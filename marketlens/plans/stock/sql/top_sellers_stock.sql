WITH best AS (
    SELECT market_place,
           row_number() OVER (PARTITION BY market_place ORDER BY sum(revenue) DESC, asin) AS rank,
           asin, sum(revenue)::DECIMAL(18,2) AS revenue
    FROM {{completed_lines}}
    WHERE source_name = 'AMAZON' AND asin IS NOT NULL
    GROUP BY market_place, asin
)
SELECT best.*, count(DISTINCT sku) AS sku_count, coalesce(sum(stock), 0)::BIGINT AS stock
FROM best
LEFT JOIN (SELECT DISTINCT asin, sku FROM order_transaction) USING (asin)
LEFT JOIN inv_final_stock USING (sku)
WHERE rank <= 10
GROUP BY ALL
