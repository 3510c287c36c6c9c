-- Pairs of users who post the same sentence at most an hour apart.
WITH s AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
p AS (SELECT DISTINCT user_id, sentence, datetime FROM s WHERE regexp_matches(sentence, '[^ \t\n\v\f\r]'))
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.sentence) AS sentences,
       min(abs(epoch_us(a.datetime) - epoch_us(b.datetime))) // 1000000 AS closest
FROM p a JOIN p b ON a.sentence = b.sentence AND a.user_id < b.user_id AND abs(epoch_us(a.datetime) - epoch_us(b.datetime)) <= 3600000000
GROUP BY ALL
