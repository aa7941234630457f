-- The ten most played titles, with distinct viewers.
WITH starts AS (
    SELECT DISTINCT event_id, session_id, content_id, user_id FROM user_events
    WHERE event_type = 'play_start' AND content_id IS NOT NULL
),
per_title AS (
    SELECT content_id, count(DISTINCT (session_id, content_id)) AS plays,
           count(DISTINCT user_id) AS viewers
    FROM starts GROUP BY content_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY plays DESC, content_id) AS rk FROM per_title
)
SELECT CAST(r.rk AS INTEGER) AS rank, r.content_id, t.title,
       CAST(r.plays AS BIGINT) AS plays, CAST(r.viewers AS BIGINT) AS viewers
FROM ranked r LEFT JOIN titles t ON t.content_id = r.content_id
WHERE r.rk <= 10
