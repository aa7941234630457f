-- Daily first-time upgraders and the running Premium total.
WITH firsts AS (
    SELECT user_id, CAST(min(event_time) AS DATE) AS day
    FROM user_events WHERE event_type = 'subscription_upgrade' GROUP BY user_id
),
base AS (
    SELECT count(*) AS b FROM users u
    WHERE u.current_plan = 'Premium'
      AND NOT EXISTS (SELECT 1 FROM firsts f WHERE f.user_id = u.user_id)
),
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(event_time) AS DATE),
                                       CAST(max(event_time) AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM user_events
),
per_day AS (
    SELECT d.day, count(f.user_id) AS n FROM days d LEFT JOIN firsts f ON f.day = d.day
    GROUP BY d.day
)
SELECT
    day,
    CAST(n AS BIGINT) AS new_upgraders,
    CAST((SELECT b FROM base) + sum(n) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT)
        AS premium_total
FROM per_day
