WITH first_lines AS (
    SELECT 'amazon' AS channel, order_id, asin AS listing,
           lower(first(user_name ORDER BY order_item_info)) AS owner
    FROM order_transaction GROUP BY order_id, asin
    UNION ALL
    SELECT 'ebay', order_id, item_id, lower(first(user_name ORDER BY order_item_info))
    FROM order_transaction GROUP BY order_id, item_id
), returned AS (
    SELECT 'amazon' AS channel, order_id, asin AS listing, ccy, market_place, sub_source_name,
           qty::DOUBLE AS quantity, refund
    FROM {{recent_amazon_returns}}
    UNION ALL
    SELECT 'ebay', order_id, item, ccy, market_place, sub_source_name, return_qty, refund
    FROM {{recent_ebay_returns}}
), at_levels AS (
    SELECT *, unnest(['channel', 'marketplace', 'store', 'owner']) AS level
    FROM returned LEFT JOIN first_lines USING (channel, order_id, listing)
)
SELECT channel, ccy, level,
       if(level IN ('marketplace', 'store'), market_place, NULL) AS market_place,
       if(level = 'store', sub_source_name, NULL) AS sub_source_name,
       if(level = 'owner', owner, NULL) AS owner,
       count(*) AS return_count, round_even(coalesce(sum(quantity), 0), 0)::BIGINT AS units,
       sum(refund)::DECIMAL(18,2) AS refund
FROM at_levels
GROUP BY ALL
