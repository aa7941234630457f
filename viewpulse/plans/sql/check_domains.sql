-- Non-null values outside each column's allowed list.
SELECT 'users' AS table_name, 'age_group' AS rule, CAST(count(*) FILTER (WHERE age_group IS NOT NULL AND age_group NOT IN ('18-24', '25-34', '35-44', '45-54', '55+')) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'region' AS rule, CAST(count(*) FILTER (WHERE region IS NOT NULL AND region NOT IN ('Midwest', 'South', 'Northeast', 'West', 'International')) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'current_plan' AS rule, CAST(count(*) FILTER (WHERE current_plan IS NOT NULL AND current_plan NOT IN ('Free', 'Premium')) AS BIGINT) AS violations FROM users
UNION ALL
SELECT 'sessions' AS table_name, 'device_type' AS rule, CAST(count(*) FILTER (WHERE device_type IS NOT NULL AND device_type NOT IN ('Mobile', 'Web', 'TV')) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'titles' AS table_name, 'genre' AS rule, CAST(count(*) FILTER (WHERE genre IS NOT NULL AND genre NOT IN ('Drama', 'Comedy', 'Action', 'Thriller', 'Sci-Fi', 'Romance', 'Horror', 'Documentary', 'Animation', 'Crime')) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'plan_history' AS table_name, 'from_plan' AS rule, CAST(count(*) FILTER (WHERE from_plan IS NOT NULL AND from_plan NOT IN ('Free', 'Premium')) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'to_plan' AS rule, CAST(count(*) FILTER (WHERE to_plan IS NOT NULL AND to_plan NOT IN ('Free', 'Premium')) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'plan_history' AS table_name, 'change_reason' AS rule, CAST(count(*) FILTER (WHERE change_reason IS NOT NULL AND change_reason NOT IN ('Engagement Upgrade', 'Recovered From Event Log')) AS BIGINT) AS violations FROM plan_history
UNION ALL
SELECT 'user_events' AS table_name, 'event_type' AS rule, CAST(count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('app_open', 'browse', 'search', 'content_view', 'play_start', 'play_complete', 'ad_start', 'add_watchlist', 'subscription_upgrade')) AS BIGINT) AS violations FROM user_events
