-- Each title assigned one genre by cumulative weights and a salted hash roll.
WITH w AS (
    SELECT genre, weight,
           sum(weight) OVER (ORDER BY genre COLLATE "C" ROWS UNBOUNDED PRECEDING) AS upper_total
    FROM genre_weights
),
total AS (SELECT sum(weight) AS t FROM genre_weights),
rolls AS (
    SELECT content_id,
           CAST(1 + (CAST('0x' || substr(md5('genre|' || CAST(content_id AS VARCHAR)), 1, 8) AS BIGINT)
                     % (SELECT t FROM total)) AS INTEGER) AS roll
    FROM titles
)
SELECT r.content_id, r.roll,
       (SELECT w.genre FROM w WHERE w.upper_total >= r.roll ORDER BY w.upper_total LIMIT 1) AS assigned_genre
FROM rolls r
