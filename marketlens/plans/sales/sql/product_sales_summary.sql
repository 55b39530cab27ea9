SELECT source_name, market_place, if(which_channel IS NULL, sku, ref_id) AS product,
       CASE WHEN source_name = 'AMAZON' THEN if(fba_sales, 'FBA', 'FBM') END AS fulfilment,
       sum(revenue)::DECIMAL(18,2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) AS order_lines
FROM {{completed_lines}}
GROUP BY ALL
