WITH waiting AS (
    SELECT *, if(source = 2, coalesce(response_date, date), date) AS waiting_since
    FROM support_messages
    WHERE no_reply = 0 AND (
        source IN (1, 3) AND is_resolved = 0
        OR source = 2 AND folder_id = 0 AND reply_status = 0
           AND ext_message_id IS NOT NULL AND sender_id <> 'eBay')
)
SELECT source, id, row_number() OVER (PARTITION BY source ORDER BY waiting_since, id) AS position,
       ss_name, if(source = 2, sender_id, from_msg) AS sender, waiting_since,
       coalesce(source = 2 AND read_status = 2, false) AS unread,
       coalesce(source = 2 AND msg_sync_status = 0, false) AS body_pending
FROM waiting
