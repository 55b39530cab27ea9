SELECT source, tag_name,
       row_number() OVER (PARTITION BY source, tag_name ORDER BY date DESC, id DESC) AS rank,
       id, date AS received_at, tag_phrase, coalesce(body, message_content) AS body
FROM support_messages LEFT JOIN {{decoded_messages}} USING (source, id)
WHERE tag_name IS NOT NULL
QUALIFY rank <= 5
