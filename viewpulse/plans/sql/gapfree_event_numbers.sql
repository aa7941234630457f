-- Distinct events numbered 1..N by event time, then event id.
SELECT event_id, CAST(row_number() OVER (ORDER BY event_time, event_id) AS BIGINT) AS seq
FROM (SELECT DISTINCT event_id, event_time FROM user_events)
