-- Sentences per tenth of polarity, neutral ones apart.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
b AS (SELECT CASE WHEN sentiment = 0 THEN NULL ELSE least(CAST(floor(round(sentiment, 9) * 10) AS INTEGER), 9) END AS bin, tweet_id FROM cs),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(-10, 10) t(i) UNION ALL SELECT NULL)
SELECT bins.bin, count(b.tweet_id) AS sentences, count(DISTINCT b.tweet_id) AS tweets
FROM bins LEFT JOIN b ON bins.bin IS NOT DISTINCT FROM b.bin GROUP BY bins.bin
