SELECT market_place, category_name, sku, sum(revenue)::DECIMAL(18,2) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units, count(*) AS order_lines
FROM {{completed_lines}}
WHERE source_name = 'SHOPIFY' AND ss_name = 'quillmere' AND lower(user_name) = 'breorel'
  AND contains(sku, 'GH1')
  AND order_date >= date_trunc('year', $run_date) AND order_date < $run_date
GROUP BY ALL
