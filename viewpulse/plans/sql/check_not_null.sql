-- Nulls in every required column, per table.
SELECT 'users' AS table_name, 'user_id' AS rule, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'signup_datetime' AS rule, CAST(count(*) FILTER (WHERE signup_datetime IS NULL) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'age_group' AS rule, CAST(count(*) FILTER (WHERE age_group IS NULL) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'current_plan' AS rule, CAST(count(*) FILTER (WHERE current_plan IS NULL) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'is_active' AS rule, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'titles' AS table_name, 'content_id' AS rule, CAST(count(*) FILTER (WHERE content_id IS NULL) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'titles' AS table_name, 'title' AS rule, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'titles' AS table_name, 'genre' AS rule, CAST(count(*) FILTER (WHERE genre IS NULL) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'titles' AS table_name, 'release_year' AS rule, CAST(count(*) FILTER (WHERE release_year IS NULL) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'titles' AS table_name, 'duration_minutes' AS rule, CAST(count(*) FILTER (WHERE duration_minutes IS NULL) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS rule, CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'user_id' AS rule, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_start' AS rule, CAST(count(*) FILTER (WHERE session_start IS NULL) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_end' AS rule, CAST(count(*) FILTER (WHERE session_end IS NULL) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'device_type' AS rule, CAST(count(*) FILTER (WHERE device_type IS NULL) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_duration_seconds' AS rule, CAST(count(*) FILTER (WHERE session_duration_seconds IS NULL) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'plan_history' AS table_name, 'plan_change_id' AS rule, CAST(count(*) FILTER (WHERE plan_change_id IS NULL) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'user_id' AS rule, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'change_time' AS rule, CAST(count(*) FILTER (WHERE change_time IS NULL) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'from_plan' AS rule, CAST(count(*) FILTER (WHERE from_plan IS NULL) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'to_plan' AS rule, CAST(count(*) FILTER (WHERE to_plan IS NULL) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'user_events' AS table_name, 'event_id' AS rule, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS violations FROM user_events
UNION ALL
SELECT 'user_events' AS table_name, 'user_id' AS rule, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations FROM user_events
UNION ALL
SELECT 'user_events' AS table_name, 'session_id' AS rule, CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS violations FROM user_events
UNION ALL
SELECT 'user_events' AS table_name, 'event_time' AS rule, CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS violations FROM user_events
UNION ALL
SELECT 'user_events' AS table_name, 'event_type' AS rule, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS violations FROM user_events
