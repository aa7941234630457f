-- Row counts per stored value: users by age group, region and plan; sessions by device; events by type.
SELECT 'users' AS table_name, 'age_group' AS column_name, age_group AS value, CAST(count(*) AS BIGINT) AS n FROM users GROUP BY age_group
UNION ALL
SELECT 'users', 'region', region, CAST(count(*) AS BIGINT) FROM users GROUP BY region
UNION ALL
SELECT 'users', 'current_plan', current_plan, CAST(count(*) AS BIGINT) FROM users GROUP BY current_plan
UNION ALL
SELECT 'sessions', 'device_type', device_type, CAST(count(*) AS BIGINT) FROM sessions GROUP BY device_type
UNION ALL
SELECT 'user_events', 'event_type', event_type, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT event_id, event_type FROM user_events) GROUP BY event_type
