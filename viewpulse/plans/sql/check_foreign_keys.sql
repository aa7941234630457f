-- Child rows whose reference matches no parent row.
SELECT 'sessions' AS table_name, 'user_id' AS rule, CAST(count(*) AS BIGINT) AS violations FROM sessions x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id)
UNION ALL
SELECT 'plan_history' AS table_name, 'user_id' AS rule, CAST(count(*) AS BIGINT) AS violations FROM plan_history x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id)
UNION ALL
SELECT 'user_events' AS table_name, 'user_id' AS rule, CAST(count(*) AS BIGINT) AS violations FROM user_events x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id)
UNION ALL
SELECT 'user_events' AS table_name, 'session_id' AS rule, CAST(count(*) AS BIGINT) AS violations FROM user_events x WHERE x.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions y WHERE y.session_id = x.session_id)
UNION ALL
SELECT 'user_events' AS table_name, 'content_id' AS rule, CAST(count(*) AS BIGINT) AS violations FROM user_events x WHERE x.content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM titles y WHERE y.content_id = x.content_id)
