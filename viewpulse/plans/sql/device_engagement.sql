-- Per device: sessions, mean length, events per session, plays, completion and watch time.
WITH e AS (SELECT DISTINCT * FROM user_events),
ev AS (SELECT session_id, count(*) AS n FROM e GROUP BY session_id),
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
    s.device_type,
    CAST(count(*) AS BIGINT) AS sessions,
    CAST(avg(s.session_duration_seconds) AS DOUBLE) AS mean_duration_seconds,
    CAST(coalesce(sum(ev.n), 0) AS DOUBLE) / count(*) AS events_per_session,
    CAST(coalesce(sum(ps.plays), 0) AS BIGINT) AS plays,
    CAST(coalesce(sum(ps.completed), 0) AS DOUBLE) / NULLIF(coalesce(sum(ps.plays), 0), 0) AS completion_rate,
    CAST(coalesce(sum(ps.ws), 0) AS BIGINT) AS watch_seconds
FROM sessions s
LEFT JOIN ev ON ev.session_id = s.session_id
LEFT JOIN ps ON ps.session_id = s.session_id
GROUP BY s.device_type
