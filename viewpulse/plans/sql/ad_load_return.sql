with e as (
  select session_id, bool_or(event_type = 'play_start') as played,
         count(distinct event_id) filter (event_type = 'ad_start') as ads
  from user_events group by session_id),
h as (
  select *, row_number() over (partition by user_id order by change_time, plan_change_id, to_plan, from_plan) as k
  from plan_history),
s as (
  select s.user_id, s.session_start as start, e.ads
  from sessions s join e on e.session_id = s.session_id
  where e.played and coalesce(
    (select arg_max(to_plan, k) from h where h.user_id = s.user_id and h.change_time <= s.session_start),
    (select from_plan from h where h.user_id = s.user_id and k = 1),
    (select any_value(current_plan) from users u where u.user_id = s.user_id)) = 'Free'),
r as (
  select ads,
         exists (select 1 from sessions o where o.user_id = s.user_id and o.session_start > s.start
                 and o.session_start <= s.start + interval 7 days) as returned,
         exists (select 1 from user_events u where u.event_type = 'subscription_upgrade' and u.user_id = s.user_id
                 and u.event_time >= s.start and u.event_time <= s.start + interval 7 days) as upgraded
  from s)
select ads, count(*) as sessions, count(*) filter (returned) as returned_sessions,
       count(*) filter (returned) / count(*) as return_rate, count(*) filter (upgraded) as upgraded_sessions,
       count(*) filter (upgraded) / count(*) as upgrade_rate
from r group by ads
