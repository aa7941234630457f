-- Titles labelled by running time with inclusive upper bounds of 85 and 130 minutes.
SELECT content_id, duration_minutes,
       CASE WHEN duration_minutes IS NULL THEN NULL
            WHEN duration_minutes <= 85 THEN 'short'
            WHEN duration_minutes <= 130 THEN 'standard'
            ELSE 'long' END AS band
FROM titles
