WITH found AS (
    SELECT 'id' AS key_type, 1::BIGINT AS position, *
    FROM support_messages SEMI JOIN {{reply_queue}} USING (source, id)
    UNION ALL
    SELECT 'order', row_number() OVER (PARTITION BY order_id, source ORDER BY date, id), *
    FROM support_messages
    WHERE source IN (1, 3)
      AND order_id IN (SELECT order_id FROM order_transaction WHERE order_status = 'Cancelled')
    UNION ALL
    SELECT 'asin', row_number() OVER (PARTITION BY asin ORDER BY date DESC NULLS FIRST, id DESC), *
    FROM support_messages
    WHERE source = 1 AND asin IN (SELECT asin FROM amazon_returns WHERE reason = 'AMZ-PG-BAD-DESC')
)
SELECT key_type, source, id, position, if(source = 2, sender_id, from_msg) AS sender,
       date AS received_at, order_id, asin, ss_name, subject, message_type, message_content
FROM found
