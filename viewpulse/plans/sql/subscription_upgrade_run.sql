-- Upgrade events for the 5 percent hashed sample of completions by Free users.
WITH c AS (
    SELECT DISTINCT e.user_id, e.session_id, e.event_time AS anchor_time
    FROM user_events e
    WHERE e.event_type = 'play_complete'
      AND e.user_id IN (SELECT user_id FROM users WHERE current_plan = 'Free')
),
sampled AS (
    SELECT * FROM c
    WHERE 1 + (CAST('0x' || substr(md5('upgrade|' || CAST(user_id AS VARCHAR) || '|'
                                        || CAST(session_id AS VARCHAR)), 1, 8) AS BIGINT) % 100) <= 5
)
SELECT
    CAST((SELECT coalesce(max(event_id), 0) FROM user_events)
         + row_number() OVER (ORDER BY user_id, anchor_time, session_id) AS BIGINT) AS event_id,
    user_id, session_id, anchor_time AS event_time, 'subscription_upgrade' AS event_type
FROM sampled
