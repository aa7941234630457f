-- Completion events by users whose current plan is Free.
SELECT DISTINCT e.event_id, e.user_id, e.session_id, e.event_time
FROM user_events e
WHERE e.event_type = 'play_complete'
  AND e.user_id IN (SELECT user_id FROM users WHERE current_plan = 'Free')
