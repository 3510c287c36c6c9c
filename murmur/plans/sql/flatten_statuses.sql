-- Stored post fields of each post's latest delivery.
WITH p AS (SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)
SELECT CAST(id AS VARCHAR) AS tweet_id,
       regexp_replace(lower(user.screen_name), '[^\x00-\x7F]', '', 'g') AS user_id,
       date_trunc('second', created_at) AS datetime, text, lang,
       CASE WHEN entities IS NULL THEN '' ELSE coalesce(regexp_replace(lower(user.location), '[^\x00-\x7F]', '', 'g'), 'none') END AS location,
       CASE WHEN entities IS NULL THEN '' ELSE coalesce(regexp_replace(lower(in_reply_to_screen_name), '[^\x00-\x7F]', '', 'g'), '') END AS reply_to,
       CASE WHEN entities IS NULL THEN '' ELSE coalesce(array_to_string(list_transform(entities.user_mentions, lambda m: regexp_replace(lower(m.screen_name), '[^\x00-\x7F]', '', 'g')), ' '), '') END AS mentions
FROM p
