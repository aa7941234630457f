-- Session end derived from start and duration, compared with the stored end.
SELECT session_id,
       session_start + to_seconds(session_duration_seconds) AS computed_end,
       session_end = session_start + to_seconds(session_duration_seconds) AS matches
FROM sessions
