SELECT channel, id, return_date, order_id, sub_source, raw_reason, reason, ccy,
       coalesce(amount, 0) AS refund, amount IS NOT NULL AS refund_known,
       round_even(coalesce(quantity, 0), 0)::BIGINT AS units
FROM {{returns_of_all_channels}}
