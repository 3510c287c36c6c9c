-- Stable 10% sample of posts by the md5 bucket of the id.
SELECT id, arg_max(user.screen_name, received_at) AS screen_name, arg_max(created_at, received_at) AS created_at
FROM statuses
WHERE CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
GROUP BY id
