-- Sessions per calendar day over an unbroken run of dates.
WITH days AS (
    SELECT CAST(unnest(generate_series(CAST(min(session_start) AS DATE),
                                       CAST(max(session_start) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM sessions
)
SELECT d.day, CAST(count(s.session_id) AS BIGINT) AS sessions
FROM days d LEFT JOIN sessions s ON CAST(s.session_start AS DATE) = d.day
GROUP BY d.day
