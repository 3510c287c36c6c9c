-- One author's current sentences in clustering order.
SELECT row_number() OVER (ORDER BY tweet_id DESC, datetime DESC, sentence_line ASC) AS position,
       tweet_id, datetime, sentence_line, sentence, sentiment, location, reply_to, mentions
FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1) WHERE user_id = 'pulse_wire_daily'
