-- Current sentences without the account kelvo_mart and its mentions.
WITH s AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1)
SELECT user_id, tweet_id, datetime, sentence_line, regexp_replace(sentence, '@kelvo_mart\b', '', 'g') AS sentence, sentiment, location,
       CASE WHEN reply_to = 'kelvo_mart' THEN '' ELSE reply_to END AS reply_to,
       array_to_string(list_filter(string_split(mentions, ' '), lambda m: m <> 'kelvo_mart'), ' ') AS mentions, retweet
FROM s WHERE user_id <> 'kelvo_mart'
