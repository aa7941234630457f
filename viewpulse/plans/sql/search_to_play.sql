-- Per normalized search term: searches followed in the same session by a view and by a play start.
WITH s AS (
    SELECT DISTINCT event_id, session_id, event_time, search_query FROM user_events
    WHERE event_type = 'search'
),
t AS (
    SELECT event_id, session_id, event_time,
           lower(regexp_replace(trim(regexp_replace(search_query, '\s+', ' ', 'g')), '^ | $', '', 'g')) AS term
    FROM s WHERE search_query IS NOT NULL
),
f AS (
    SELECT t.term,
           EXISTS (SELECT 1 FROM user_events v WHERE v.session_id = t.session_id
                   AND v.event_type = 'content_view' AND v.event_time >= t.event_time) AS viewed,
           EXISTS (SELECT 1 FROM user_events p WHERE p.session_id = t.session_id
                   AND p.event_type = 'play_start' AND p.event_time >= t.event_time) AS played
    FROM t WHERE length(t.term) > 0
)
SELECT term, CAST(count(*) AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE viewed) AS BIGINT) AS searches_with_view,
       CAST(count(*) FILTER (WHERE played) AS BIGINT) AS searches_with_play,
       CAST(count(*) FILTER (WHERE played) AS DOUBLE) / count(*) AS play_rate
FROM f GROUP BY term
