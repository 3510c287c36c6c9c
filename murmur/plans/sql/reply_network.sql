-- Reply counts between authors and reply targets.
SELECT user_id, reply_to, count(DISTINCT tweet_id) AS tweets, avg(sentiment) AS mean
FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1) WHERE reply_to NOT IN ('', 'null') GROUP BY user_id, reply_to
