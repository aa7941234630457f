-- Play starts with the viewer's plan, the session's device and the title's length.
SELECT DISTINCT e.event_id, e.user_id, e.session_id, e.content_id, e.event_time,
       u.current_plan, s.device_type, t.duration_minutes
FROM user_events e
JOIN users u ON u.user_id = e.user_id
JOIN sessions s ON s.session_id = e.session_id
JOIN titles t ON t.content_id = e.content_id
WHERE e.event_type = 'play_start'
