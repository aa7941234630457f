-- Sessions, distinct users and share of sessions per stored device value.
SELECT
    device_type,
    CAST(count(*) AS BIGINT) AS sessions,
    CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM sessions) AS session_share
FROM sessions GROUP BY device_type
