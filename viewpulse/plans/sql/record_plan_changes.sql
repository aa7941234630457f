-- One Free-to-Premium change per upgrade event, numbered after the highest change id.
WITH u AS (
    SELECT DISTINCT event_id, user_id, event_time FROM user_events
    WHERE event_type = 'subscription_upgrade'
)
SELECT
    CAST((SELECT coalesce(max(plan_change_id), 0) FROM plan_history)
         + row_number() OVER (ORDER BY user_id, event_time, event_id) AS BIGINT) AS plan_change_id,
    user_id, event_time AS change_time, 'Free' AS from_plan, 'Premium' AS to_plan,
    'Engagement Upgrade' AS change_reason
FROM u
