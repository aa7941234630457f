-- Event times rounded to whole seconds, exactly half a second rounding up.
SELECT DISTINCT event_id, event_time,
       make_timestamp(CAST(floor((epoch_us(event_time) + 500000) / 1000000) AS BIGINT) * 1000000) AS event_time_s
FROM user_events
