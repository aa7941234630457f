-- A repeatable 10 percent holdout of users by hashed key.
WITH b AS (
    SELECT user_id,
           CAST(1 + (CAST('0x' || substr(md5('holdout|' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) % 100) AS INTEGER) AS bucket
    FROM users
)
SELECT user_id, bucket FROM b WHERE bucket <= 10
