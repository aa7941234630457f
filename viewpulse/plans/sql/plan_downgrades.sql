-- Daily Premium-to-Free plan changes and the users they affect.
SELECT CAST(change_time AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS downgrades,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM plan_history
WHERE from_plan = 'Premium' AND to_plan = 'Free'
GROUP BY CAST(change_time AS DATE)
