-- Daily active users, sessions, plays, completed plays and watch time by session start date.
WITH e AS (SELECT DISTINCT * FROM user_events),
plays AS (
    SELECT session_id, content_id,
           max(percent_watched) AS pct,
           max(watch_time_seconds) AS ws,
           bool_or(event_type = 'play_complete') AS has_complete
    FROM e
    WHERE event_type IN ('play_start', 'play_complete') AND content_id IS NOT NULL
    GROUP BY session_id, content_id
    HAVING bool_or(event_type = 'play_start')
),
ps AS (
    SELECT session_id, count(*) AS plays, count(*) FILTER (WHERE pct >= 80) AS completed,
           sum(ws) AS ws
    FROM plays GROUP BY session_id
)
SELECT
    CAST(s.session_start AS DATE) AS day,
    CAST(count(DISTINCT s.user_id) AS BIGINT) AS active_users,
    CAST(count(*) AS BIGINT) AS sessions,
    CAST(coalesce(sum(ps.plays), 0) AS BIGINT) AS plays,
    CAST(coalesce(sum(ps.completed), 0) AS BIGINT) AS completed_plays,
    CAST(coalesce(sum(ps.ws), 0) AS BIGINT) AS watch_seconds
FROM sessions s LEFT JOIN ps ON ps.session_id = s.session_id
GROUP BY CAST(s.session_start AS DATE)
