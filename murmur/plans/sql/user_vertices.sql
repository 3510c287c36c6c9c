-- One user per author, mentioned user or reply target, with one settled location.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
names AS (SELECT user_id AS userid FROM cs UNION SELECT unnest(string_split(mentions, ' ')) FROM cs UNION SELECT reply_to FROM cs),
loc AS (SELECT user_id, arg_max(location, (datetime, location)) AS location FROM cs WHERE location <> '' GROUP BY user_id)
SELECT userid, coalesce(loc.location, '') AS location
FROM names LEFT JOIN loc ON names.userid = loc.user_id WHERE userid NOT IN ('', 'null')
