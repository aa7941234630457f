-- The change log as half-open validity intervals per user.
SELECT user_id, plan_change_id, to_plan AS plan, change_time AS valid_from,
       lead(change_time) OVER (PARTITION BY user_id ORDER BY change_time, plan_change_id) AS valid_to
FROM plan_history
