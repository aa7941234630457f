with e as (select distinct * exclude (received_at) from user_events where content_id is not null),
p as (
  select session_id, content_id,
         arg_min(user_id, (event_time, event_id)) filter (event_type = 'play_start') as user_id,
         min(event_time) filter (event_type = 'play_start') as started_at,
         max(watch_time_seconds) filter (event_type in ('play_start', 'play_complete')) as watch_seconds,
         max(percent_watched) filter (event_type in ('play_start', 'play_complete')) as percent_watched,
         count(*) filter (event_type = 'ad_start') as ads
  from e group by session_id, content_id having count(*) filter (event_type = 'play_start') > 0),
h as (
  select *, row_number() over (partition by user_id order by change_time, plan_change_id, to_plan, from_plan) as k
  from plan_history)
select p.session_id, p.content_id, p.user_id, p.started_at,
       coalesce((select arg_max(to_plan, k) from h where h.user_id = p.user_id and h.change_time <= p.started_at),
                (select from_plan from h where h.user_id = p.user_id and k = 1), u.current_plan) as plan,
       s.device_type, t.genre, p.watch_seconds, p.percent_watched,
       coalesce(p.percent_watched >= 80, false) as completed, p.ads
from p left join users u on u.user_id = p.user_id left join sessions s on s.session_id = p.session_id
left join titles t on t.content_id = p.content_id
