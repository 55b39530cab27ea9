WITH confirmations AS (
    SELECT source, date,
           TRY_CAST(regexp_extract(TRY_CAST(data AS JSON) ->> 'message_row_id', '^\d+$') AS BIGINT)
               AS message_id
    FROM message_app_logs
    WHERE action = 'root_cause_confirmed'
)
SELECT m.source, m.id, count(c.message_id) > 0 AS confirmed, min(c.date) AS confirmed_at,
       if(confirmed, root_cause, 'LLM suggestion (not confirmed)') AS root_cause_display
FROM support_messages m
LEFT JOIN confirmations c ON c.message_id = m.id AND (c.source IS NULL OR c.source = m.source)
WHERE root_cause IS NOT NULL
GROUP BY m.source, m.id, root_cause
