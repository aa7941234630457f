-- Stored rows and distinct first-column values per table.
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_keys FROM users
UNION ALL
SELECT 'titles' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT content_id) AS BIGINT) AS distinct_keys FROM titles
UNION ALL
SELECT 'sessions' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT session_id) AS BIGINT) AS distinct_keys FROM sessions
UNION ALL
SELECT 'plan_history' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT plan_change_id) AS BIGINT) AS distinct_keys FROM plan_history
UNION ALL
SELECT 'user_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_keys FROM user_events
UNION ALL
SELECT 'genre_weights' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT genre) AS BIGINT) AS distinct_keys FROM genre_weights
UNION ALL
SELECT 'year_bands' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT y_start) AS BIGINT) AS distinct_keys FROM year_bands
