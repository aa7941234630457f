-- One row per event with all ten columns.
SELECT DISTINCT event_id, user_id, session_id, event_time, event_type, content_id,
       watch_time_seconds, percent_watched, search_query, received_at
FROM user_events
