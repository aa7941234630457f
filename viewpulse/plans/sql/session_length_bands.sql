-- Per device and session-length band: sessions, users, plays and events per session.
WITH e AS (SELECT DISTINCT * FROM user_events),
ev AS (SELECT session_id, count(*) AS n FROM e GROUP BY session_id),
plays AS (
    SELECT session_id, content_id FROM e
    WHERE event_type = 'play_start' AND content_id IS NOT NULL
    GROUP BY session_id, content_id
),
ps AS (SELECT session_id, count(*) AS n FROM plays GROUP BY session_id),
s AS (
    SELECT session_id, user_id, device_type,
           CASE WHEN session_duration_seconds IS NULL THEN 'open'
                WHEN session_duration_seconds <= 30 THEN 'bounce'
                WHEN session_duration_seconds <= 600 THEN 'short'
                WHEN session_duration_seconds <= 1800 THEN 'medium'
                WHEN session_duration_seconds <= 3600 THEN 'long'
                ELSE 'very_long' END AS band
    FROM sessions
)
SELECT s.device_type, s.band,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS users,
       CAST(coalesce(sum(ps.n), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(ev.n), 0) AS DOUBLE) / count(*) AS events_per_session
FROM s LEFT JOIN ev ON ev.session_id = s.session_id LEFT JOIN ps ON ps.session_id = s.session_id
GROUP BY s.device_type, s.band
