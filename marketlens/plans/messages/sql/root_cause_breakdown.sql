SELECT source, date_trunc('month', if(source = 2, response_date, date))::DATE AS month,
       coalesce(phrase, 'Other') AS category, count(*) AS message_count
FROM support_messages
LEFT JOIN {{phrase_dictionary}} ON send_type = 4 AND phrase = trim(root_cause, ' ')
WHERE trim(root_cause, ' ') <> ''
GROUP BY ALL
