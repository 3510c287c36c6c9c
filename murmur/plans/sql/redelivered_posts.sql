-- Posts stored under more than one arrival time.
SELECT tweet_id, min(user_id) AS user_id, count(DISTINCT datetime) AS copies,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1) GROUP BY tweet_id HAVING count(DISTINCT datetime) > 1
