-- The support tool's log with integer channel and store, and the store's name.
WITH actions AS (
    SELECT id, date AS log_date,
           TRY_CAST(if(source = floor(source), source, NULL) AS BIGINT) AS source,
           TRY_CAST(if(sub_source = floor(sub_source), sub_source, NULL) AS BIGINT) AS sub_source,
           action, data, user_id
    FROM message_app_logs
)
SELECT *, (SELECT min(ss_name) FROM support_messages WHERE sub_source = a.sub_source) AS ss_name
FROM actions a
