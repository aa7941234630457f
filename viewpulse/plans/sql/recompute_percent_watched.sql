-- Play starts with percent recomputed from watch time and title length.
WITH s AS (
    SELECT DISTINCT event_id, content_id, watch_time_seconds, percent_watched FROM user_events
    WHERE event_type = 'play_start' AND watch_time_seconds IS NOT NULL
),
c AS (
    SELECT s.event_id, s.percent_watched,
           CAST(CAST((CAST(s.watch_time_seconds AS BIGINT) * 20000 + t.duration_minutes * 60)
                     // (CAST(t.duration_minutes AS BIGINT) * 120) AS DECIMAL(18, 0)) / 100
                AS DECIMAL(12, 2)) AS computed
    FROM s JOIN titles t ON t.content_id = s.content_id WHERE t.duration_minutes > 0
)
SELECT event_id, percent_watched, computed, percent_watched = computed AS matches FROM c
