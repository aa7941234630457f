with h as (
  select *, row_number() over (partition by user_id order by change_time, plan_change_id, to_plan, from_plan) as k
  from plan_history),
d as (
  select unnest(generate_series(min(change_time)::date, max(change_time)::date, interval 1 day))::date as day
  from plan_history),
a as (select user_id from users union select user_id from plan_history),
s as (
  select d.day, a.user_id, coalesce(
           (select arg_max(to_plan, k) from h where h.user_id = a.user_id and h.change_time < d.day),
           (select from_plan from h where h.user_id = a.user_id and k = 1),
           (select any_value(current_plan) from users u where u.user_id = a.user_id)) as plan
  from d cross join a),
m as (
  select distinct user_id, change_time::date as day from plan_history
  where from_plan = 'Premium' and to_plan = 'Free')
select s.day, count(*) filter (s.plan = 'Premium') as premium_users,
       count(m.user_id) filter (s.plan = 'Premium') as downgraded_users,
       case when count(*) filter (s.plan = 'Premium') > 0
            then count(m.user_id) filter (s.plan = 'Premium') / count(*) filter (s.plan = 'Premium') end
         as downgrade_share
from s left join m on m.user_id = s.user_id and m.day = s.day group by s.day
