WITH stores AS (
    SELECT sub_source FROM listing_data WHERE which_channel = 2 AND sub_source IS NOT NULL
), mailboxes AS (
    SELECT lower(trim(to_msg, ' ')) AS address FROM support_messages
    WHERE source = 3 AND (address LIKE 'admin@%' OR address LIKE 'help@%')
), messages AS (
    SELECT *, coalesce(lower(trim(from_msg, ' ')), '') AS sender,
           coalesce(lower(trim(from_name, ' ')), '') AS sender_name
    FROM support_messages
)
SELECT source, if(source = 2, response_date, date)::DATE AS message_date, ss_name, message_type,
       count(*) AS message_count,
       count(*) FILTER (if(source = 2, reply_status, is_resolved) = 0) AS unresolved_count
FROM messages
WHERE message_date IS NOT NULL AND CASE
    WHEN source = 2 THEN ext_message_id IS NOT NULL AND sub_source IN (FROM stores)
        AND sender_id <> 'eBay' AND sender_id NOT IN (SELECT sub_source::VARCHAR FROM stores)
    WHEN sender = 'notices@platform.example' OR sender_name = 'platform notices' THEN false
    WHEN source = 3 THEN sender NOT IN (FROM mailboxes)
    ELSE source = 1
END
GROUP BY ALL
