-- The ten catalog rows with the smallest content ids.
SELECT content_id, title, genre, release_year, duration_minutes
FROM titles ORDER BY content_id LIMIT 10
