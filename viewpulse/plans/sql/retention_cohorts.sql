-- Weekly retention by week of first session (weeks start on Monday).
WITH w AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', session_start) AS DATE) AS week FROM sessions
),
cohort AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohort GROUP BY cohort_week),
last AS (SELECT CAST(date_trunc('week', max(session_start)) AS DATE) AS lw FROM sessions),
grid AS (
    SELECT s.cohort_week, s.size, unnest(range(0, CAST((l.lw - s.cohort_week) / 7 AS BIGINT) + 1)) AS k
    FROM sizes s, last l
),
act AS (
    SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS BIGINT) AS k, count(*) AS n
    FROM w JOIN cohort c ON c.user_id = w.user_id GROUP BY 1, 2
)
SELECT
    g.cohort_week, CAST(g.k AS INTEGER) AS week_offset, CAST(g.size AS BIGINT) AS cohort_size,
    CAST(coalesce(a.n, 0) AS BIGINT) AS active_users,
    CAST(coalesce(a.n, 0) AS DOUBLE) / g.size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_week = g.cohort_week AND a.k = g.k
