-- Each play start's viewer plan at the moment of the play.
WITH st AS (SELECT DISTINCT event_id, user_id, event_time FROM user_events WHERE event_type = 'play_start')
SELECT st.event_id, st.user_id, st.event_time,
       coalesce(
        (SELECT h.to_plan FROM plan_history h
         WHERE h.user_id = st.user_id AND h.change_time <= st.event_time
         ORDER BY h.change_time DESC, h.plan_change_id DESC LIMIT 1),
        (SELECT h.from_plan FROM plan_history h
         WHERE h.user_id = st.user_id
         ORDER BY h.change_time, h.plan_change_id LIMIT 1),
        (SELECT u.current_plan FROM users u WHERE u.user_id = st.user_id LIMIT 1)) AS plan
FROM st
