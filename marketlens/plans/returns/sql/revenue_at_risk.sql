SELECT channel, id, order_id, ccy, amount AS refund, order_value, order_date, ss_name,
       market_place, order_status,
       row_number() OVER (PARTITION BY channel, market_place ORDER BY order_value DESC, id) AS rank
FROM {{returns_of_all_channels}}
LEFT JOIN {{order_totals}} USING (order_id)
WHERE channel = 'amazon' OR return_date >= $run_date - 30
