WITH turns AS (
    SELECT DISTINCT conv_id, coalesce(turn // 4096, 0) AS part, turn,
           coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), placed AS (
    SELECT *, text || '<|im_end|>' || chr(10) AS body,
           '<|im_start|>' || role || chr(10) || body AS rendered,
           sum(length(rendered)) OVER (
               PARTITION BY conv_id, part
               ORDER BY turn NULLS LAST, sha256(concat_ws(':', length(role), role, text))
           )::INT AS stop
    FROM turns
), whole AS (
    SELECT conv_id, list([role, text] ORDER BY part, stop) AS content FROM placed GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, len(content) AS n_turns, count(*) AS n_copies
    FROM whole w
    WHERE NOT EXISTS (
        FROM whole longer
        WHERE longer.content[1] = w.content[1]
          AND len(longer.content) > len(w.content)
          AND longer.content[:len(w.content)] = w.content
    )
    GROUP BY content
)
SELECT conv_id, part, n_turns, n_copies, string_agg(rendered, '' ORDER BY stop) AS text,
       coalesce(list({'start': (stop - length(body))::INT, 'end': stop} ORDER BY stop)
           FILTER (role = 'assistant'), []) AS loss_spans
FROM placed JOIN maximal USING (conv_id)
GROUP BY conv_id, part, n_turns, n_copies
