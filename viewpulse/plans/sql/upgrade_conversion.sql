-- Share of users who began on the Free plan that upgraded to Premium.
WITH per_user AS (
    SELECT user_id, bool_or(event_type = 'subscription_upgrade') AS upgraded
    FROM user_events GROUP BY user_id
),
eligible AS (
    SELECT u.user_id, p.upgraded
    FROM users u JOIN per_user p ON p.user_id = u.user_id
    WHERE u.current_plan = 'Free' OR p.upgraded
)
SELECT
    CAST(count(*) AS BIGINT) AS eligible_users,
    CAST(count(*) FILTER (WHERE upgraded) AS BIGINT) AS converted_users,
    CAST(count(*) FILTER (WHERE upgraded) AS DOUBLE) / NULLIF(count(*), 0) AS conversion_rate
FROM eligible
