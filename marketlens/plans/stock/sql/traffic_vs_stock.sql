SELECT ref_id, which_channel, market_place, sub_source, impressions, clicks, base_skus,
       coalesce(stock, 0) AS stock, coalesce(unresolved, true) AS unresolved
FROM {{traffic_funnel}}
LEFT JOIN {{listing_stock}} USING (ref_id, which_channel, market_place, sub_source)
WHERE month = DATE '2026-06-01'
