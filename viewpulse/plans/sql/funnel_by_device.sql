-- The viewing funnel per session device.
WITH e AS (
    SELECT DISTINCT event_id, session_id, event_type, event_time FROM user_events
),
s1 AS (SELECT session_id, min(event_time) AS t FROM e WHERE event_type = 'app_open' GROUP BY 1),
s2 AS (
    SELECT e.session_id, min(e.event_time) AS t FROM e JOIN s1 ON e.session_id = s1.session_id
    WHERE e.event_type IN ('browse', 'search') AND e.event_time >= s1.t GROUP BY 1
),
s3 AS (
    SELECT e.session_id, min(e.event_time) AS t FROM e JOIN s2 ON e.session_id = s2.session_id
    WHERE e.event_type = 'content_view' AND e.event_time >= s2.t GROUP BY 1
),
s4 AS (
    SELECT e.session_id, min(e.event_time) AS t FROM e JOIN s3 ON e.session_id = s3.session_id
    WHERE e.event_type = 'play_start' AND e.event_time >= s3.t GROUP BY 1
),
s5 AS (
    SELECT e.session_id, min(e.event_time) AS t FROM e JOIN s4 ON e.session_id = s4.session_id
    WHERE e.event_type = 'play_complete' AND e.event_time >= s4.t GROUP BY 1
),
reached AS (
    SELECT session_id, 1 AS step FROM s1 UNION ALL SELECT session_id, 2 FROM s2
    UNION ALL SELECT session_id, 3 FROM s3 UNION ALL SELECT session_id, 4 FROM s4
    UNION ALL SELECT session_id, 5 FROM s5
),
devices AS (
    SELECT DISTINCT s.device_type FROM sessions s
    WHERE s.session_id IN (SELECT session_id FROM e)
),
grid AS (SELECT d.device_type, g.step FROM devices d, (SELECT unnest(range(1, 6)) AS step) g),
counts AS (
    SELECT s.device_type, r.step, count(*) AS n
    FROM reached r JOIN sessions s ON s.session_id = r.session_id
    GROUP BY s.device_type, r.step
),
j AS (
    SELECT g.device_type, g.step, coalesce(c.n, 0) AS sessions
    FROM grid g LEFT JOIN counts c
      ON c.device_type IS NOT DISTINCT FROM g.device_type AND c.step = g.step
)
SELECT
    device_type, CAST(step AS INTEGER) AS step, CAST(sessions AS BIGINT) AS sessions,
    CAST(sessions AS DOUBLE) / NULLIF(first_value(sessions) OVER (
        PARTITION BY device_type ORDER BY step), 0) AS overall_rate
FROM j
