-- Non-null values longer than the declared width, in characters.
SELECT 'users' AS table_name, 'age_group' AS rule, CAST(count(*) FILTER (WHERE length(age_group) > 20) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'current_plan' AS rule, CAST(count(*) FILTER (WHERE length(current_plan) > 10) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'titles' AS table_name, 'title' AS rule, CAST(count(*) FILTER (WHERE length(title) > 200) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'titles' AS table_name, 'genre' AS rule, CAST(count(*) FILTER (WHERE length(genre) > 50) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'sessions' AS table_name, 'device_type' AS rule, CAST(count(*) FILTER (WHERE length(device_type) > 10) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'plan_history' AS table_name, 'from_plan' AS rule, CAST(count(*) FILTER (WHERE length(from_plan) > 10) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'to_plan' AS rule, CAST(count(*) FILTER (WHERE length(to_plan) > 10) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'change_reason' AS rule, CAST(count(*) FILTER (WHERE length(change_reason) > 50) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'user_events' AS table_name, 'event_type' AS rule, CAST(count(*) FILTER (WHERE length(event_type) > 30) AS BIGINT) AS violations FROM user_events
UNION ALL
SELECT 'user_events' AS table_name, 'search_query' AS rule, CAST(count(*) FILTER (WHERE length(search_query) > 200) AS BIGINT) AS violations FROM user_events
