-- Key values stored in two or more rows.
SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'titles' AS table_name, CAST(content_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM titles WHERE content_id IS NOT NULL GROUP BY content_id HAVING count(*) > 1
UNION ALL
SELECT 'sessions' AS table_name, CAST(session_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'plan_history' AS table_name, CAST(plan_change_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM plan_history WHERE plan_change_id IS NOT NULL GROUP BY plan_change_id HAVING count(*) > 1
UNION ALL
SELECT 'user_events' AS table_name, CAST(event_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM user_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
