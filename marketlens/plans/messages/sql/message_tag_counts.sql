WITH tagged AS (
    SELECT *, if(source = 2, trunc(ext_message_id)::HUGEINT::VARCHAR, message_id) AS message_key
    FROM support_messages
    WHERE tag_name IS NOT NULL AND date >= $run_date - 30 AND message_key IS NOT NULL
)
SELECT source, tag_name, count(*) OVER (PARTITION BY source, tag_name) AS message_count,
       date AS latest_at, message_key AS latest_key, tag_phrase AS latest_phrase
FROM tagged
QUALIFY row_number() OVER (PARTITION BY source, tag_name ORDER BY date DESC, id DESC) = 1
