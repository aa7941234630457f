-- Searches, sessions and users per normalized search term.
WITH s AS (
    SELECT DISTINCT event_id, session_id, user_id, search_query FROM user_events
    WHERE event_type = 'search'
),
t AS (
    SELECT *, lower(regexp_replace(trim(regexp_replace(search_query, '\s+', ' ', 'g')), '^ | $', '', 'g')) AS term
    FROM s WHERE search_query IS NOT NULL
)
SELECT term, CAST(count(*) AS BIGINT) AS searches,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM t WHERE length(term) > 0 GROUP BY term
