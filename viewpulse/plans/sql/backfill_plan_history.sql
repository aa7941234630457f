-- Plan changes recovered from upgrade events of users with no history.
WITH u AS (
    SELECT DISTINCT event_id, user_id, event_time FROM user_events e
    WHERE event_type = 'subscription_upgrade'
      AND NOT EXISTS (SELECT 1 FROM plan_history h WHERE h.user_id = e.user_id)
)
SELECT
    CAST((SELECT coalesce(max(plan_change_id), 0) FROM plan_history)
         + row_number() OVER (ORDER BY user_id, event_time, event_id) AS BIGINT) AS plan_change_id,
    user_id, event_time AS change_time, 'Free' AS from_plan, 'Premium' AS to_plan,
    'Recovered From Event Log' AS change_reason
FROM u
