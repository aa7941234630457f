-- Title count and the ranges of duration and release year.
SELECT CAST(count(*) AS BIGINT) AS movie_count,
       CAST(min(duration_minutes) AS INTEGER) AS min_duration,
       CAST(max(duration_minutes) AS INTEGER) AS max_duration,
       CAST(min(release_year) AS INTEGER) AS min_year,
       CAST(max(release_year) AS INTEGER) AS max_year
FROM titles
