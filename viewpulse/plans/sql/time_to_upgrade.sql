with p as (
  select user_id, min(event_time) as begin, min(event_time) filter (event_type = 'subscription_upgrade') as upgrade
  from user_events group by user_id),
l as (
  select (epoch_us(coalesce(p.upgrade, (select max(event_time) from user_events))) - epoch_us(p.begin))
           // 86400000000 as length, p.upgrade is not null as upgraded
  from p join users u on u.user_id = p.user_id
  where u.current_plan = 'Free' or p.upgrade is not null),
d as (select unnest(range(0, (select max(length) from l) + 1)) as day),
c as (
  select d.day, count(*) filter (l.length >= d.day) as at_risk,
         count(*) filter (l.upgraded and l.length = d.day) as upgraded
  from d cross join l group by d.day)
select day, at_risk, upgraded,
       product(1 - upgraded / at_risk) over (order by day) as still_free
from c
