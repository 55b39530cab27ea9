WITH catalogue AS (
    SELECT lower(product_id) AS record_id, customer_name, title, availability
    FROM (SELECT unnest(merchant_products, recursive := true) FROM listing_data)
    WHERE is_active = 1
    QUALIFY row_number() OVER (
        PARTITION BY lower(product_id) ORDER BY feed_label, lan, customer_name, title, availability
    ) = 1
)
SELECT record_id, ref_id AS item_group, marketplace, customer_name, title, availability,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DECIMAL(18,2) AS spend, sum(sales)::DECIMAL(18,2) AS sales,
       sum(orders)::DECIMAL(18,2) AS orders,
       100 * sum(spend) / nullif(sum(sales), 0) AS acos,
       sum(sales) / nullif(sum(spend), 0) AS roas
FROM {{ad_rows}} JOIN catalogue USING (record_id)
WHERE source = 3 AND record_type = 'product' AND month = DATE '2026-05-01'
GROUP BY ALL
