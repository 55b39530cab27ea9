WITH payloads AS (
    SELECT TRY_CAST(data AS JSON) AS payload, date, user_id
    FROM message_app_logs
    WHERE action = 'phrase_added'
), entries AS (
    SELECT TRY_CAST(payload ->> 'send_type' AS BIGINT) AS send_type,
           trim(payload ->> 'phrase', ' ') AS phrase, date, user_id
    FROM payloads
    WHERE json_type(payload, 'send_type') IN ('BIGINT', 'UBIGINT')
      AND json_type(payload, 'phrase') = 'VARCHAR'
)
SELECT send_type, phrase,
       ['Warning', 'Block', 'Own warning', 'Root cause', 'Corrective actions',
        'Listing flag issue'][greatest(send_type, 0)] AS type_name,
       count(*) AS entry_count, min(date) AS first_added,
       first(user_id ORDER BY date, user_id) AS added_by,
       count(*) OVER (PARTITION BY send_type) AS phrases_of_type
FROM entries
WHERE phrase <> ''
GROUP BY send_type, phrase
