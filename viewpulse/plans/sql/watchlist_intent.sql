-- Watchlist add rate of viewed titles and follow-through of added titles.
WITH e AS (SELECT DISTINCT * FROM user_events WHERE content_id IS NOT NULL),
viewed AS (SELECT DISTINCT session_id, content_id FROM e WHERE event_type = 'content_view'),
added_in_session AS (
    SELECT DISTINCT session_id, content_id FROM e WHERE event_type = 'add_watchlist'
),
added AS (
    SELECT user_id, content_id, min(event_time) AS first_add
    FROM e WHERE event_type = 'add_watchlist' GROUP BY user_id, content_id
),
played AS (
    SELECT a.user_id, a.content_id FROM added a
    WHERE EXISTS (SELECT 1 FROM e s
                  WHERE s.event_type = 'play_start' AND s.user_id = a.user_id
                    AND s.content_id = a.content_id AND s.event_time >= a.first_add)
),
c AS (
    SELECT
        (SELECT count(*) FROM viewed) AS viewed_pairs,
        (SELECT count(*) FROM viewed v JOIN added_in_session x
           ON x.session_id = v.session_id AND x.content_id = v.content_id) AS viewed_pairs_added,
        (SELECT count(*) FROM added) AS added_pairs,
        (SELECT count(*) FROM played) AS added_pairs_played
)
SELECT
    CAST(viewed_pairs AS BIGINT) AS viewed_pairs,
    CAST(viewed_pairs_added AS BIGINT) AS viewed_pairs_added,
    CAST(viewed_pairs_added AS DOUBLE) / NULLIF(viewed_pairs, 0) AS add_rate,
    CAST(added_pairs AS BIGINT) AS added_pairs,
    CAST(added_pairs_played AS BIGINT) AS added_pairs_played,
    CAST(added_pairs_played AS DOUBLE) / NULLIF(added_pairs, 0) AS follow_through_rate
FROM c
