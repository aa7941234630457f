with s as (
  select distinct user_id, content_id, event_time from user_events
  where event_type = 'play_start' and content_id is not null),
f as (select user_id, content_id, min(event_time) as first from s group by all),
r as (
  select f.*, exists (select 1 from s where s.user_id = f.user_id and s.content_id <> f.content_id
                      and s.event_time >= f.first and s.event_time <= f.first + interval 7 days) as retained
  from f)
select t.genre, count(*) as title_viewers, count(*) filter (retained) as retained_viewers,
       count(*) filter (retained) / count(*) as retention_rate
from r join titles t on t.content_id = r.content_id group by t.genre
