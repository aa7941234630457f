with v as (
  select distinct content_id, user_id from user_events
  where event_type = 'play_start' and content_id in (select content_id from titles)),
n as (select content_id, count(*) as viewers from v group by all),
p as (
  select a.content_id, b.content_id as other_content_id, count(*) as shared_viewers
  from v a join v b on a.user_id = b.user_id and a.content_id <> b.content_id group by all),
s as (
  select p.*, p.shared_viewers / (a.viewers + b.viewers - p.shared_viewers) as similarity
  from p join n a on a.content_id = p.content_id join n b on b.content_id = p.other_content_id)
select content_id,
       row_number() over (partition by content_id order by similarity desc, shared_viewers desc, other_content_id) as rank,
       other_content_id, shared_viewers, similarity
from s qualify rank <= 10
