-- Share of plays watched to at least 80 percent and share with a completion event.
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
)
SELECT
    CAST(count(*) AS BIGINT) AS plays,
    CAST(count(*) FILTER (WHERE pct >= 80) AS BIGINT) AS completed_plays,
    CAST(count(*) FILTER (WHERE pct >= 80) AS DOUBLE) / NULLIF(count(*), 0) AS completion_rate,
    CAST(count(*) FILTER (WHERE has_complete) AS BIGINT) AS plays_with_complete,
    CAST(count(*) FILTER (WHERE has_complete) AS DOUBLE) / NULLIF(count(*), 0) AS complete_event_rate,
    CAST(coalesce(sum(ws), 0) AS BIGINT) AS watch_seconds
FROM plays
