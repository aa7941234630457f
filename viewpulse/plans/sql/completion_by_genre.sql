-- Plays, completion rate and watch time per catalog genre.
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
    t.genre,
    CAST(count(*) AS BIGINT) AS plays,
    CAST(count(*) FILTER (WHERE p.pct >= 80) AS BIGINT) AS completed_plays,
    CAST(count(*) FILTER (WHERE p.pct >= 80) AS DOUBLE) / count(*) AS completion_rate,
    CAST(coalesce(sum(p.ws), 0) AS BIGINT) AS watch_seconds
FROM plays p JOIN titles t ON t.content_id = p.content_id
GROUP BY t.genre
