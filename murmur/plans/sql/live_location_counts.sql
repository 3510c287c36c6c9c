-- Sentences and posts per hour and first-written location.
WITH k AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at, location) = 1)
SELECT date_trunc('hour', datetime) AS window_start, location, count(*) AS sentences, count(DISTINCT tweet_id) AS tweets FROM k GROUP BY 1, 2
