-- Share of plays by viewers on the Free plan at play time that showed an ad.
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
    SELECT DISTINCT session_id, content_id FROM e
    WHERE event_type = 'ad_start' AND content_id IS NOT NULL
)
SELECT
    CAST(count(*) AS BIGINT) AS free_plays,
    CAST(count(a.session_id) AS BIGINT) AS free_plays_with_ad,
    CAST(count(a.session_id) AS DOUBLE) / NULLIF(count(*), 0) AS ad_exposure_rate
FROM tagged t
LEFT JOIN ads a ON a.session_id = t.session_id AND a.content_id = t.content_id
WHERE t.plan = 'Free'
