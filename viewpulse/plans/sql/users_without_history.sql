-- Users with no plan change on record.
SELECT user_id, current_plan FROM users u
WHERE NOT EXISTS (SELECT 1 FROM plan_history h WHERE h.user_id = u.user_id)
