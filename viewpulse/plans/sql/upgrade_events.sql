-- One upgrade event per candidate, numbered after the log's highest id.
WITH c AS (
    SELECT DISTINCT e.user_id, e.session_id, e.event_time AS anchor_time
    FROM user_events e
    WHERE e.event_type = 'play_complete'
      AND e.user_id IN (SELECT user_id FROM users WHERE current_plan = 'Free')
)
SELECT
    CAST((SELECT coalesce(max(event_id), 0) FROM user_events)
         + row_number() OVER (ORDER BY user_id, anchor_time, session_id) AS BIGINT) AS event_id,
    user_id, session_id, anchor_time AS event_time,
    'subscription_upgrade' AS event_type,
    CAST(NULL AS BIGINT) AS content_id, CAST(NULL AS INTEGER) AS watch_time_seconds,
    CAST(NULL AS DECIMAL(5, 2)) AS percent_watched, CAST(NULL AS VARCHAR) AS search_query
FROM c
