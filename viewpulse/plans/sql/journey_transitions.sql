with e as (select distinct session_id, event_id, event_time, event_type from user_events),
n as (
  select event_type, event_time, event_id,
         lead(event_type) over w as next_type, lead(event_time) over w as next_time,
         row_number() over w as k
  from e window w as (partition by session_id order by event_time, event_id)),
steps as (
  select event_type as from_type, next_type as to_type, epoch_us(next_time) - epoch_us(event_time) as us from n
  union all select null, event_type, null from n where k = 1)
select from_type, to_type, count(*) as transitions,
       count(*) / sum(count(*)) over (partition by from_type) as share,
       case when from_type is not null and to_type is not null then avg(us) / 1e6 end as mean_seconds
from steps group by from_type, to_type
