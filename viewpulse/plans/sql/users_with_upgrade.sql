-- Users with at least one upgrade event, once each.
SELECT user_id, current_plan FROM users u
WHERE EXISTS (SELECT 1 FROM user_events e
              WHERE e.user_id = u.user_id AND e.event_type = 'subscription_upgrade')
