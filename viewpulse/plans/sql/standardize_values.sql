with listed(table_name, column_name, value) as (values
  ('users', 'age_group', '18-24'),
  ('users', 'age_group', '25-34'),
  ('users', 'age_group', '35-44'),
  ('users', 'age_group', '45-54'),
  ('users', 'age_group', '55+'),
  ('users', 'region', 'Midwest'),
  ('users', 'region', 'South'),
  ('users', 'region', 'Northeast'),
  ('users', 'region', 'West'),
  ('users', 'region', 'International'),
  ('users', 'current_plan', 'Free'),
  ('users', 'current_plan', 'Premium'),
  ('sessions', 'device_type', 'Mobile'),
  ('sessions', 'device_type', 'Web'),
  ('sessions', 'device_type', 'TV'),
  ('titles', 'genre', 'Drama'),
  ('titles', 'genre', 'Comedy'),
  ('titles', 'genre', 'Action'),
  ('titles', 'genre', 'Thriller'),
  ('titles', 'genre', 'Sci-Fi'),
  ('titles', 'genre', 'Romance'),
  ('titles', 'genre', 'Horror'),
  ('titles', 'genre', 'Documentary'),
  ('titles', 'genre', 'Animation'),
  ('titles', 'genre', 'Crime'),
  ('plan_history', 'from_plan', 'Free'),
  ('plan_history', 'from_plan', 'Premium'),
  ('plan_history', 'to_plan', 'Free'),
  ('plan_history', 'to_plan', 'Premium'),
  ('user_events', 'event_type', 'app_open'),
  ('user_events', 'event_type', 'browse'),
  ('user_events', 'event_type', 'search'),
  ('user_events', 'event_type', 'content_view'),
  ('user_events', 'event_type', 'play_start'),
  ('user_events', 'event_type', 'play_complete'),
  ('user_events', 'event_type', 'ad_start'),
  ('user_events', 'event_type', 'add_watchlist'),
  ('user_events', 'event_type', 'subscription_upgrade')),
stored as (
  select 'users' as table_name, 'age_group' as column_name, age_group as stored_value from users
  union all
  select 'users' as table_name, 'region' as column_name, region as stored_value from users
  union all
  select 'users' as table_name, 'current_plan' as column_name, current_plan as stored_value from users
  union all
  select 'sessions' as table_name, 'device_type' as column_name, device_type as stored_value from sessions
  union all
  select 'titles' as table_name, 'genre' as column_name, genre as stored_value from titles
  union all
  select 'plan_history' as table_name, 'from_plan' as column_name, from_plan as stored_value from plan_history
  union all
  select 'plan_history' as table_name, 'to_plan' as column_name, to_plan as stored_value from plan_history
  union all
  select 'user_events' as table_name, 'event_type' as column_name, event_type as stored_value from user_events),
counted as (select table_name, column_name, stored_value, count(*) as row_count from stored group by all),
space as (select string_agg(chr(c), '') as characters from (select unnest([
  9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) as c))
select c.table_name, c.column_name, c.stored_value, coalesce(l.value, c.stored_value) as standard_value,
       l.value is not null as known, c.row_count
from counted c cross join space left join listed l
  on l.table_name = c.table_name and l.column_name = c.column_name
 and translate(trim(c.stored_value, space.characters), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = lower(l.value)
