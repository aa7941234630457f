-- Each genre weight with the grand total and the running total in genre order.
SELECT genre, weight,
       CAST(sum(weight) OVER () AS BIGINT) AS total_weight,
       CAST(sum(weight) OVER (ORDER BY genre COLLATE "C" ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_weight
FROM genre_weights
