-- Per-author volume and polarity profile.
SELECT user_id, count(DISTINCT tweet_id) AS tweets, count(*) AS sentences,
       count(*) FILTER (WHERE sentiment > 0) AS positive, count(*) FILTER (WHERE sentiment < 0) AS negative,
       count(*) FILTER (WHERE sentiment = 0) AS neutral, avg(sentiment) AS mean,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1) GROUP BY user_id
