-- Sessions that pass the load: all columns set, device width, unique key, owner exists.
SELECT * FROM sessions s
WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND session_start IS NOT NULL
  AND session_end IS NOT NULL AND device_type IS NOT NULL AND session_duration_seconds IS NOT NULL
  AND length(device_type) <= 10
  AND (SELECT count(*) FROM sessions x WHERE x.session_id = s.session_id) = 1
  AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
