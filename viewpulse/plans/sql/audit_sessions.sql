-- Sessions and events that contradict session facts.
WITH e AS (SELECT DISTINCT event_id, user_id, session_id, event_time FROM user_events)
SELECT 'end_mismatch' AS rule,
       CAST(count(*) FILTER (WHERE session_end <> session_start + to_seconds(session_duration_seconds)) AS BIGINT) AS violations
FROM sessions
UNION ALL
SELECT 'user_mismatch', CAST(count(*) AS BIGINT)
FROM e JOIN sessions s ON s.session_id = e.session_id WHERE e.user_id <> s.user_id
UNION ALL
SELECT 'event_outside_session', CAST(count(*) AS BIGINT)
FROM e JOIN sessions s ON s.session_id = e.session_id
WHERE e.event_time < s.session_start OR (s.session_end IS NOT NULL AND e.event_time > s.session_end)
UNION ALL
SELECT 'session_before_signup', CAST(count(*) AS BIGINT)
FROM sessions s JOIN users u ON u.user_id = s.user_id WHERE s.session_start < u.signup_datetime
