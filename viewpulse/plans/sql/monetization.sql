-- Daily Free-plan plays, their ad starts, ads per Free play and first-time upgraders.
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
play_days AS (
    SELECT CAST(t.play_time AS DATE) AS day, count(*) AS free_plays,
           coalesce(sum(a.n), 0) AS ad_starts
    FROM tagged t LEFT JOIN ads a ON a.session_id = t.session_id AND a.content_id = t.content_id
    WHERE t.plan = 'Free'
    GROUP BY CAST(t.play_time AS DATE)
),
up_days AS (
    SELECT day, count(*) AS new_upgraders FROM (
        SELECT user_id, CAST(min(event_time) AS DATE) AS day
        FROM e WHERE event_type = 'subscription_upgrade' GROUP BY user_id
    ) GROUP BY day
)
SELECT
    coalesce(p.day, u.day) AS day,
    CAST(coalesce(p.free_plays, 0) AS BIGINT) AS free_plays,
    CAST(coalesce(p.ad_starts, 0) AS BIGINT) AS ad_starts,
    CAST(coalesce(p.ad_starts, 0) AS DOUBLE) / NULLIF(coalesce(p.free_plays, 0), 0) AS ads_per_free_play,
    CAST(coalesce(u.new_upgraders, 0) AS BIGINT) AS new_upgraders
FROM play_days p FULL OUTER JOIN up_days u ON u.day = p.day
