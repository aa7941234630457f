-- Every event naming an existing title, with the title's metadata.
SELECT DISTINCT e.event_id, e.event_type, e.event_time, e.content_id,
       t.title, t.genre, t.release_year, t.duration_minutes
FROM user_events e JOIN titles t ON t.content_id = e.content_id
