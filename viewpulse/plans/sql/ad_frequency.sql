-- Per device: Free-plan plays, their ad starts, and plays by number of ads.
WITH e AS (SELECT DISTINCT * FROM user_events),
first_starts AS (
    SELECT session_id, content_id, user_id, event_time AS play_time
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id, content_id
                                     ORDER BY event_time, event_id) AS rn
        FROM e WHERE event_type = 'play_start' AND content_id IS NOT NULL
    ) WHERE rn = 1
),
tagged AS (
    SELECT p.*, coalesce(
        (SELECT h.to_plan FROM plan_history h
         WHERE h.user_id = p.user_id AND h.change_time <= p.play_time
         ORDER BY h.change_time DESC, h.plan_change_id DESC LIMIT 1),
        (SELECT h.from_plan FROM plan_history h
         WHERE h.user_id = p.user_id
         ORDER BY h.change_time, h.plan_change_id LIMIT 1),
        (SELECT u.current_plan FROM users u WHERE u.user_id = p.user_id LIMIT 1)) AS plan
    FROM first_starts p
),
ads AS (
    SELECT session_id, content_id, count(*) AS n FROM e
    WHERE event_type = 'ad_start' AND content_id IS NOT NULL GROUP BY session_id, content_id
),
free AS (
    SELECT s.device_type, coalesce(a.n, 0) AS ads
    FROM tagged t
    LEFT JOIN ads a ON a.session_id = t.session_id AND a.content_id = t.content_id
    LEFT JOIN sessions s ON s.session_id = t.session_id
    WHERE t.plan = 'Free'
)
SELECT device_type,
       CAST(count(*) AS BIGINT) AS free_plays,
       CAST(sum(ads) AS BIGINT) AS ad_starts,
       CAST(sum(ads) AS DOUBLE) / count(*) AS ads_per_play,
       CAST(count(*) FILTER (WHERE ads = 0) AS BIGINT) AS plays_0_ads,
       CAST(count(*) FILTER (WHERE ads = 1) AS BIGINT) AS plays_1_ad,
       CAST(count(*) FILTER (WHERE ads = 2) AS BIGINT) AS plays_2_ads,
       CAST(count(*) FILTER (WHERE ads >= 3) AS BIGINT) AS plays_3_plus_ads
FROM free GROUP BY device_type
