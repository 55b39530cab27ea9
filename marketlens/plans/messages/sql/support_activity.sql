SELECT log_date, source, sub_source, action, ss_name, count(*) AS log_count,
       count(*) - count(user_id) AS system_actions, count(DISTINCT user_id) AS active_users
FROM {{support_actions}}
GROUP BY ALL
