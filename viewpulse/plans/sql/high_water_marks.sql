-- Highest id used in each id-assigning table, zero when empty.
SELECT 'user_events' AS table_name, 'event_id' AS id_column, CAST(coalesce(max(event_id), 0) AS BIGINT) AS max_id FROM user_events
UNION ALL
SELECT 'plan_history', 'plan_change_id', CAST(coalesce(max(plan_change_id), 0) AS BIGINT) FROM plan_history
UNION ALL
SELECT 'sessions', 'session_id', CAST(coalesce(max(session_id), 0) AS BIGINT) FROM sessions
