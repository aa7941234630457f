-- Completions with watch seconds recomputed from percent and title length, truncated.
WITH s AS (
    SELECT DISTINCT event_id, content_id, watch_time_seconds, percent_watched FROM user_events
    WHERE event_type = 'play_complete' AND percent_watched IS NOT NULL
),
c AS (
    SELECT s.event_id, s.watch_time_seconds,
           CAST(trunc(s.percent_watched * t.duration_minutes * 60 / 100) AS INTEGER) AS computed
    FROM s JOIN titles t ON t.content_id = s.content_id WHERE t.duration_minutes > 0
)
SELECT event_id, watch_time_seconds, computed, watch_time_seconds = computed AS matches FROM c
