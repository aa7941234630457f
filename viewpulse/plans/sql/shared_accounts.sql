with s as (
  select session_id, user_id, session_start as a,
         coalesce(session_end, session_start + to_seconds(session_duration_seconds)) as z
  from sessions where coalesce(session_end, session_start + to_seconds(session_duration_seconds)) > session_start),
o as (
  select s.session_id, s.user_id,
         exists (select 1 from s t where t.user_id = s.user_id and t.session_id <> s.session_id and t.a < s.z and t.z > s.a) as together
  from s),
points as (
  select user_id, t, sum(step) as step
  from (select user_id, a as t, 1 as step from s union all select user_id, z, -1 from s) group by all),
c as (
  select user_id, t, sum(step) over w as n, lead(t) over w as until from points
  window w as (partition by user_id order by t)),
m as (
  select user_id, max(n) as most_at_once, sum(epoch_us(until) - epoch_us(t)) filter (n > 1) / 1e6 as shared_seconds
  from c group by user_id having max(n) > 1)
select m.user_id, count(*) as sessions, count(*) filter (o.together) as overlapping_sessions,
       any_value(m.most_at_once) as most_at_once, any_value(m.shared_seconds) as shared_seconds
from m join o on o.user_id = m.user_id group by m.user_id
