WITH lines AS (
    SELECT list_position(['AMAZON', 'EBAY', 'SHOPIFY'], source_name) AS source, order_id,
           CASE WHEN market_place IS NULL THEN 'UNSPECIFIED' WHEN market_place = 'UK' THEN 'GBP'
                WHEN market_place = 'US' THEN 'USD' WHEN market_place = 'Canada' THEN 'CAD'
                ELSE 'EUR' END AS ccy,
           order_status, order_total::DECIMAL(18,2) AS earned
    FROM order_transaction
    WHERE source_name IN ('AMAZON', 'EBAY', 'SHOPIFY')
), sold AS (
    FROM lines WHERE order_status = 'Completed'
), entries AS (
    SELECT source, order_id, coalesce(currency, 'UNSPECIFIED') AS ccy, 1 AS entry,
           amount::DECIMAL(18,2) AS amount,
           if(source = 2 AND booking_entry IS DISTINCT FROM 'DEBIT', -fee, fee)::DECIMAL(18,2) AS fee
    FROM order_expenses
    WHERE source IN (1, 2) OR source = 3 AND test = 0
), judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN NOT EXISTS (FROM lines o WHERE o.source = r.source AND o.order_id = r.order_id)
            THEN 'unknown_order'
        WHEN NOT EXISTS (FROM sold o WHERE o.source = r.source AND o.order_id = r.order_id)
            THEN 'not_completed'
        WHEN NOT EXISTS (FROM entries o WHERE o.source = r.source AND o.order_id = r.order_id)
            THEN 'unsettled'
        ELSE 'matched' END AS status
    FROM (FROM sold UNION ALL BY NAME FROM entries) r
)
SELECT source, status, ccy, count(DISTINCT order_id) AS order_count,
       count(order_status) AS order_lines, coalesce(sum(earned), 0)::DECIMAL(18,2) AS revenue,
       count(entry) AS ledger_rows, coalesce(sum(amount), 0)::DECIMAL(18,2) AS ledger_amount,
       coalesce(sum(fee), 0)::DECIMAL(18,2) AS ledger_fee
FROM judged
GROUP BY ALL
