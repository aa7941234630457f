-- Play starts classified by viewer plan and session device, first match.
WITH st AS (SELECT DISTINCT event_id, user_id, session_id FROM user_events WHERE event_type = 'play_start')
SELECT st.event_id,
       CASE WHEN u.current_plan = 'Premium' AND s.device_type = 'TV' THEN 'premium_tv'
             WHEN u.current_plan = 'Premium' THEN 'premium_other'
             WHEN u.current_plan = 'Free' AND s.device_type = 'TV' THEN 'free_tv'
             WHEN u.current_plan = 'Free' AND s.device_type = 'Web' THEN 'free_web'
             WHEN u.current_plan = 'Free' AND s.device_type = 'Mobile' THEN 'free_mobile' END AS segment
FROM st LEFT JOIN users u ON u.user_id = st.user_id LEFT JOIN sessions s ON s.session_id = st.session_id
