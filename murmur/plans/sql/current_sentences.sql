-- Current state of the sentence table: latest written_at per primary key.
SELECT * FROM sentence_store
QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1
