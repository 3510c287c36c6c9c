-- Distinct posts in which each author mentions each name.
SELECT user_id, mentioned, count(DISTINCT tweet_id) AS tweets
FROM (SELECT user_id, tweet_id, unnest(string_split(mentions, ' ')) AS mentioned FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1))
WHERE mentioned NOT IN ('', 'null') GROUP BY user_id, mentioned
