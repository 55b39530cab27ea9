SELECT id,
       row_number() OVER (PARTITION BY ss_name ORDER BY coalesce(response_date, date), id)
           AS position,
       ss_name, sender_id AS sender, coalesce(response_date, date) AS waiting_since,
       coalesce(read_status = 2, false) AS unread,
       coalesce(msg_sync_status = 0, false) AS body_pending
FROM support_messages
WHERE source = 2 AND (unread AND folder_id = 0 OR body_pending AND ext_message_id IS NOT NULL)
