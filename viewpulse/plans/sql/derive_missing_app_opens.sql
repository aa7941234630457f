-- The app_open event each session lacks, numbered after the log's highest id.
WITH lacking AS (
    SELECT s.session_id, s.user_id, s.session_start FROM sessions s
    WHERE NOT EXISTS (SELECT 1 FROM user_events e
                      WHERE e.session_id = s.session_id AND e.event_type = 'app_open')
)
SELECT
    CAST((SELECT coalesce(max(event_id), 0) FROM user_events)
         + row_number() OVER (ORDER BY session_start, session_id) AS BIGINT) AS event_id,
    user_id, session_id, session_start AS event_time, 'app_open' AS event_type,
    CAST(NULL AS BIGINT) AS content_id, CAST(NULL AS INTEGER) AS watch_time_seconds,
    CAST(NULL AS DECIMAL(5, 2)) AS percent_watched, CAST(NULL AS VARCHAR) AS search_query
FROM lacking
