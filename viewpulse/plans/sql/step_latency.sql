-- Seconds from a session's first parent event to its first child at or after it.
WITH e AS (
    SELECT DISTINCT event_id, session_id, event_type,
           date_trunc('second', event_time) AS t
    FROM user_events
),
pairs(parent, child) AS (
    VALUES ('content_view', 'play_start'), ('play_start', 'play_complete'),
           ('play_start', 'ad_start'), ('content_view', 'add_watchlist'),
           ('play_complete', 'subscription_upgrade')
),
p AS (
    SELECT pairs.parent, pairs.child, e.session_id, min(e.t) AS pt
    FROM pairs JOIN e ON e.event_type = pairs.parent GROUP BY 1, 2, 3
),
c AS (
    SELECT p.parent, p.child, p.session_id, p.pt, min(e.t) AS ct
    FROM p JOIN e ON e.session_id = p.session_id AND e.event_type = p.child AND e.t >= p.pt
    GROUP BY 1, 2, 3, 4
),
d AS (SELECT parent, child, date_diff('second', pt, ct) AS s FROM c)
SELECT
    pairs.parent, pairs.child,
    CAST(count(d.s) AS BIGINT) AS sessions,
    CAST(min(d.s) AS BIGINT) AS min_seconds,
    CAST(avg(d.s) AS DOUBLE) AS mean_seconds,
    CAST(max(d.s) AS BIGINT) AS max_seconds
FROM pairs LEFT JOIN d ON d.parent = pairs.parent AND d.child = pairs.child
GROUP BY pairs.parent, pairs.child
