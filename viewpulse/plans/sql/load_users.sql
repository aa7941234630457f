-- Accounts that pass the load, with is_active defaulting to true.
WITH u AS (
    SELECT user_id, signup_datetime, age_group, region, current_plan,
           coalesce(is_active, true) AS is_active
    FROM users
)
SELECT * FROM u
WHERE user_id IS NOT NULL AND signup_datetime IS NOT NULL AND age_group IS NOT NULL
  AND region IS NOT NULL AND current_plan IS NOT NULL
  AND length(age_group) <= 20 AND length(region) <= 50 AND length(current_plan) <= 10
  AND (SELECT count(*) FROM users x WHERE x.user_id = u.user_id) = 1
