-- A stable bucket 1..100 per user from the MD5 of 'exp1|' and the user id.
SELECT user_id,
       CAST(1 + (CAST('0x' || substr(md5('exp1|' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) % 100) AS INTEGER) AS bucket
FROM users
