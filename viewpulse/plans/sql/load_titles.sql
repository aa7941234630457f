-- Titles that pass the load: all columns set, widths respected, key unique in the input.
SELECT content_id, title, genre, release_year, duration_minutes
FROM titles t
WHERE content_id IS NOT NULL AND title IS NOT NULL AND genre IS NOT NULL
  AND release_year IS NOT NULL AND duration_minutes IS NOT NULL
  AND length(title) <= 200 AND length(genre) <= 50
  AND (SELECT count(*) FROM titles x WHERE x.content_id = t.content_id) = 1
