SELECT source, party, order_id, ref_id, subject, count(*) AS message_count,
       min(sent_at) AS first_at, max(sent_at) AS last_at,
       list(id ORDER BY position)[if(source = 2, -12, 1):] AS message_ids
FROM {{message_thread_positions}}
GROUP BY source, party, order_id, ref_id, subject
