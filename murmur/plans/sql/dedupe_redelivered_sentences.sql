-- Current sentence rows of each post's first arrival time only.
SELECT user_id, tweet_id, datetime, sentence_line, sentence, sentiment, location, reply_to, mentions, retweet
FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1)
QUALIFY datetime = min(datetime) OVER (PARTITION BY tweet_id)
