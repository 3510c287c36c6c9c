-- Top 10 users by tweets, zero included.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
names AS (SELECT user_id AS userid FROM cs UNION SELECT unnest(string_split(mentions, ' ')) FROM cs UNION SELECT reply_to FROM cs),
tw AS (SELECT user_id, count(DISTINCT tweet_id) AS n FROM cs GROUP BY user_id),
c AS (SELECT userid, coalesce(tw.n, 0) AS tweets FROM names LEFT JOIN tw ON names.userid = tw.user_id WHERE userid NOT IN ('', 'null'))
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, userid) AS INTEGER) AS rank, userid, tweets FROM c ORDER BY rank LIMIT 10
