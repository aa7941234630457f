with p as (
  select session_id, content_id, max(percent_watched) as percent
  from user_events where content_id is not null and event_type in ('play_start', 'play_complete')
  group by all having bool_or(event_type = 'play_start')),
n as (select session_id, count(*) as plays, count(*) filter (percent >= 80) as completed from p group by session_id),
s as (
  select s.user_id, u.age_group, u.region, u.current_plan, s.device_type, coalesce(n.plays, 0) as plays,
         coalesce(n.completed, 0) as completed,
         s.user_id in (select user_id from user_events where event_type = 'subscription_upgrade') as upgraded
  from sessions s join users u on u.user_id = s.user_id left join n on n.session_id = s.session_id)
select concat_ws(',', case when grouping(age_group) = 0 then 'age_group' end, case when grouping(region) = 0 then 'region' end,
                 case when grouping(current_plan) = 0 then 'current_plan' end,
                 case when grouping(device_type) = 0 then 'device_type' end) as split_by,
       age_group, region, current_plan, device_type, count(*) as sessions, count(distinct user_id) as viewers,
       count(distinct user_id) filter (upgraded) as upgraded_viewers, sum(plays) as plays, sum(completed) as completed_plays
from s group by cube (age_group, region, current_plan, device_type)
