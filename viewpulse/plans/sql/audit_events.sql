-- Events out of sequence, lacking payload, completed under 80 percent, or ads to Premium viewers.
WITH e AS (SELECT DISTINCT * FROM user_events),
parents(child, parent) AS (
    VALUES ('content_view', 'browse'), ('content_view', 'search'),
           ('play_start', 'content_view'), ('add_watchlist', 'content_view'),
           ('play_complete', 'play_start'), ('ad_start', 'play_start'),
           ('subscription_upgrade', 'play_complete')
)
SELECT 'no_predecessor' AS rule, CAST(count(*) AS BIGINT) AS violations
FROM e c
WHERE c.event_type IN (SELECT child FROM parents)
  AND NOT EXISTS (
      SELECT 1 FROM e p JOIN parents m ON m.parent = p.event_type
      WHERE m.child = c.event_type AND p.session_id = c.session_id AND p.event_time <= c.event_time)
UNION ALL
SELECT 'missing_payload', CAST(count(*) AS BIGINT) FROM e
WHERE (event_type IN ('content_view', 'play_start', 'play_complete', 'ad_start', 'add_watchlist')
       AND content_id IS NULL)
   OR (event_type IN ('play_start', 'play_complete')
       AND (watch_time_seconds IS NULL OR percent_watched IS NULL))
   OR (event_type = 'search' AND search_query IS NULL)
UNION ALL
SELECT 'complete_under_80', CAST(count(*) AS BIGINT) FROM e
WHERE event_type = 'play_complete' AND percent_watched < 80
UNION ALL
SELECT 'ad_while_premium', CAST(count(*) AS BIGINT) FROM e a
WHERE a.event_type = 'ad_start' AND coalesce(
        (SELECT h.to_plan FROM plan_history h
         WHERE h.user_id = a.user_id AND h.change_time <= a.event_time
         ORDER BY h.change_time DESC, h.plan_change_id DESC LIMIT 1),
        (SELECT h.from_plan FROM plan_history h
         WHERE h.user_id = a.user_id
         ORDER BY h.change_time, h.plan_change_id LIMIT 1),
        (SELECT u.current_plan FROM users u WHERE u.user_id = a.user_id LIMIT 1)) = 'Premium'
