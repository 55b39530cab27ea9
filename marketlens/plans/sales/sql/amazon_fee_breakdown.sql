WITH products AS (
    SELECT order_id, asin, count(*) OVER (PARTITION BY order_id) AS parts
    FROM (SELECT DISTINCT order_id, asin FROM {{completed_lines}} WHERE source_name = 'AMAZON')
)
SELECT asin, ccy, event, regexp_replace(charge_type, '(?s)\|.*', '') AS charge_type,
       coalesce(sum((amount / parts)::DECIMAL(26,8)), 0)::DECIMAL(18,2) AS total_amount
FROM {{ledger_entries}} JOIN products USING (order_id)
WHERE source = 1
GROUP BY ALL
