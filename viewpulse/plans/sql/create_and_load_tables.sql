with u as (
  select *, case when user_id is null or signup_datetime is null or age_group is null or region is null
                   or current_plan is null or is_active is null then 'not_null'
                 when length(current_plan) > 10 or length(age_group) > 20 or length(region) > 50 then 'too_long'
                 else 'stored' end as status
  from users),
t as (
  select *, case when content_id is null or title is null or genre is null or release_year is null
                   or duration_minutes is null then 'not_null'
                 when length(title) > 200 or length(genre) > 50 then 'too_long' else 'stored' end as status
  from titles),
s as (
  select *, case when session_id is null or user_id is null or session_start is null or session_end is null
                   or device_type is null or session_duration_seconds is null then 'not_null'
                 when length(device_type) > 10 then 'too_long'
                 when user_id not in (select user_id from u where status = 'stored') then 'missing_parent'
                 else 'stored' end as status
  from sessions),
h as (
  select case when plan_change_id is null or user_id is null or change_time is null or from_plan is null
                or to_plan is null then 'not_null'
              when length(from_plan) > 10 or length(to_plan) > 10 or length(change_reason) > 50 then 'too_long'
              when user_id not in (select user_id from u where status = 'stored') then 'missing_parent'
              else 'stored' end as status
  from plan_history),
e as (
  select case when event_id is null or user_id is null or session_id is null or event_time is null
                or event_type is null then 'not_null'
              when length(event_type) > 30 or length(search_query) > 200 then 'too_long'
              when user_id not in (select user_id from u where status = 'stored')
                or session_id not in (select session_id from s where status = 'stored')
                or content_id not in (select content_id from t where status = 'stored') then 'missing_parent'
              else 'stored' end as status
  from (select distinct on (event_id) * from user_events)),
found as (
  select 'users' as table_name, status from u union all select 'titles', status from t
  union all select 'sessions', status from s union all select 'plan_history', status from h
  union all select 'user_events', status from e)
select n.table_name, k.status, count(f.status) as row_count
from (select unnest(['users', 'titles', 'sessions', 'plan_history', 'user_events']) as table_name) n
cross join (select unnest(['stored', 'not_null', 'too_long', 'missing_parent']) as status) k
left join found f on f.table_name = n.table_name and f.status = k.status
group by all
