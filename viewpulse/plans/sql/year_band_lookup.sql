-- Each title's first release-year band (by end year) whose end is at least its year.
WITH chosen AS (
    SELECT t.content_id, t.release_year,
           (SELECT b.y_start FROM year_bands b WHERE b.y_end >= t.release_year
            ORDER BY b.y_end, b.y_start LIMIT 1) AS y_start,
           (SELECT b.y_end FROM year_bands b WHERE b.y_end >= t.release_year
            ORDER BY b.y_end, b.y_start LIMIT 1) AS y_end
    FROM titles t
)
SELECT content_id, release_year, y_start, y_end,
       CASE WHEN y_end IS NULL THEN NULL ELSE y_start <= release_year END AS in_band
FROM chosen
