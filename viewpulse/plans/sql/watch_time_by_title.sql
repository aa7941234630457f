-- Per title: plays, viewers, completions and total watch time.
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
viewers AS (
    SELECT content_id, count(DISTINCT user_id) AS v FROM e
    WHERE event_type = 'play_start' AND content_id IS NOT NULL GROUP BY content_id
)
SELECT
    p.content_id,
    CAST(count(*) AS BIGINT) AS plays,
    CAST(max(v.v) AS BIGINT) AS viewers,
    CAST(count(*) FILTER (WHERE p.pct >= 80) AS BIGINT) AS completed_plays,
    CAST(coalesce(sum(p.ws), 0) AS BIGINT) AS watch_seconds
FROM plays p JOIN viewers v ON v.content_id = p.content_id
GROUP BY p.content_id
