-- Volume and mean polarity per stored location.
SELECT location, count(DISTINCT tweet_id) AS tweets, count(*) AS sentences, avg(sentiment) AS mean,
       count(*) FILTER (WHERE sentiment <> 0) AS non_neutral
FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1) GROUP BY location
