-- Written rows per table and day.
SELECT 'sessions' AS table_name, CAST(session_start AS DATE) AS day, CAST(count(*) AS BIGINT) AS row_count
FROM sessions GROUP BY 2
UNION ALL
SELECT 'plan_history', CAST(change_time AS DATE), CAST(count(*) AS BIGINT) FROM plan_history GROUP BY 2
UNION ALL
SELECT 'user_events', CAST(event_time AS DATE), CAST(count(*) AS BIGINT) FROM user_events GROUP BY 2
