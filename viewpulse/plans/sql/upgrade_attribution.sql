with e as (select distinct event_id, session_id, event_time, event_type, content_id from user_events),
c as (select * from e where event_type = 'play_complete'),
u as (
  select (select content_id from c where c.session_id = u.session_id and c.event_time <= u.event_time
          order by c.event_time desc, c.event_id desc limit 1) as content_id
  from e u where event_type = 'subscription_upgrade'),
n as (
  select content_id, sum(completions) as completions, sum(upgrades) as upgrades
  from (select content_id, 1 as completions, 0 as upgrades from c union all select content_id, 0, 1 from u)
  group by content_id)
select n.content_id, t.title, n.completions, n.upgrades,
       case when n.completions > 0 then n.upgrades / n.completions end as upgrade_rate
from n left join titles t on t.content_id = n.content_id
