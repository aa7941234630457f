-- How late events arrive per event date.
WITH e AS (SELECT DISTINCT event_id, event_time, received_at FROM user_events),
l AS (
    SELECT event_id, CAST(event_time AS DATE) AS day,
           (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag
    FROM e
)
SELECT
    day,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS late_events,
    CAST(max(lag) AS DOUBLE) AS max_lag_seconds,
    CAST(count(*) FILTER (WHERE lag > 3600) AS DOUBLE) / count(*) AS share_late
FROM l GROUP BY day
