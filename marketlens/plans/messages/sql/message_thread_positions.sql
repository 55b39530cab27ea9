WITH threaded AS (
    SELECT source, from_msg AS party, order_id, asin AS ref_id, subject, id, date AS sent_at
    FROM support_messages WHERE source = 1
    UNION ALL
    SELECT source, if(folder_id = 1, receiver_id, sender_id), NULL, item_id, NULL, id,
           coalesce(response_date, date)
    FROM support_messages WHERE source = 2
    UNION ALL
    SELECT source, NULL, order_id, NULL, NULL, id, date
    FROM support_messages WHERE source = 3 AND order_id IS NOT NULL
)
SELECT *, row_number() OVER (
    PARTITION BY source, party, order_id, ref_id, subject ORDER BY sent_at NULLS FIRST, id
) AS position
FROM threaded
