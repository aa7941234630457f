-- Earliest browse or search per session and user.
SELECT session_id, user_id, min(event_time) AS first_action_time
FROM user_events WHERE event_type IN ('browse', 'search') GROUP BY session_id, user_id
