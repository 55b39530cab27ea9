WITH parsed AS (
    SELECT *, if(source = 2, TRY_CAST(subject AS JSON), NULL) AS subject_json,
           if(source = 2, TRY_CAST(message_content AS JSON), NULL) AS body_json,
           if(source = 3, TRY_CAST(attachments AS JSON), NULL) AS links_json,
           coalesce(json_type(links_json) = 'ARRAY'
                    AND list_has_all(['VARCHAR'], json_type(links_json, '$[*]')), false) AS is_list
    FROM support_messages
    WHERE source IN (2, 3)
)
SELECT source, id,
       if(json_type(subject_json) = 'VARCHAR', subject_json ->> '$', subject) AS subject,
       if(json_type(body_json) = 'VARCHAR', body_json ->> '$', message_content) AS body,
       if(is_list, links_json ->> '$[*]', []) AS attachment_links,
       source = 3 AND attachments IS NOT NULL AND NOT is_list AS bad_attachments
FROM parsed
