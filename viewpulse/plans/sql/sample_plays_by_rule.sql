-- Play starts kept at a per-segment rate, repeatably by hashed event id.
WITH st AS (SELECT DISTINCT event_id, user_id, session_id FROM user_events WHERE event_type = 'play_start'),
r AS (
    SELECT st.event_id,
           CASE WHEN u.current_plan = 'Premium' AND s.device_type = 'TV' THEN 55
             WHEN u.current_plan = 'Premium' THEN 60
             WHEN u.current_plan = 'Free' AND s.device_type = 'TV' THEN 65
             WHEN u.current_plan = 'Free' AND s.device_type = 'Web' THEN 70
             WHEN u.current_plan = 'Free' AND s.device_type = 'Mobile' THEN 75 END AS rate,
           CAST(1 + (CAST('0x' || substr(md5('completion|' || CAST(st.event_id AS VARCHAR)), 1, 8) AS BIGINT) % 100) AS INTEGER) AS bucket
    FROM st LEFT JOIN users u ON u.user_id = st.user_id LEFT JOIN sessions s ON s.session_id = st.session_id
)
SELECT event_id, CAST(rate AS INTEGER) AS rate, bucket FROM r WHERE rate IS NOT NULL AND bucket <= rate
