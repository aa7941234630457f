-- Users with current plan set to Premium where an upgrade event exists.
SELECT user_id, signup_datetime, age_group, region,
       CASE WHEN EXISTS (SELECT 1 FROM user_events e
                         WHERE e.user_id = u.user_id AND e.event_type = 'subscription_upgrade')
            THEN 'Premium' ELSE current_plan END AS current_plan,
       is_active
FROM users u
