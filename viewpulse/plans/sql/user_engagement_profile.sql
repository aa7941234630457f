-- One summary row per account.
WITH e AS (SELECT DISTINCT * FROM user_events),
s AS (SELECT user_id, count(*) AS n FROM sessions GROUP BY user_id),
ev AS (
    SELECT user_id, count(*) AS n, min(event_time) AS first_seen, max(event_time) AS last_seen,
           bool_or(event_type = 'subscription_upgrade') AS upgraded
    FROM e GROUP BY user_id
),
plays AS (
    SELECT user_id, session_id, content_id, max(percent_watched) AS pct,
           max(watch_time_seconds) AS ws
    FROM e WHERE event_type IN ('play_start', 'play_complete') AND content_id IS NOT NULL
    GROUP BY user_id, session_id, content_id
    HAVING bool_or(event_type = 'play_start')
),
ps AS (
    SELECT user_id, count(*) AS plays, count(*) FILTER (WHERE pct >= 80) AS completed,
           sum(ws) AS ws
    FROM plays GROUP BY user_id
)
SELECT
    u.user_id, u.current_plan,
    CAST(coalesce(s.n, 0) AS BIGINT) AS sessions,
    CAST(coalesce(ev.n, 0) AS BIGINT) AS events,
    CAST(coalesce(ps.plays, 0) AS BIGINT) AS plays,
    CAST(coalesce(ps.completed, 0) AS BIGINT) AS completed_plays,
    CAST(coalesce(ps.ws, 0) AS BIGINT) AS watch_seconds,
    ev.first_seen, ev.last_seen,
    coalesce(ev.upgraded, false) AS upgraded
FROM users u
LEFT JOIN s ON s.user_id = u.user_id
LEFT JOIN ev ON ev.user_id = u.user_id
LEFT JOIN ps ON ps.user_id = u.user_id
