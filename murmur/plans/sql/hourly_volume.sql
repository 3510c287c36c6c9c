-- Hourly activity over the whole span, empty hours included.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1), ct AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1),
s AS (SELECT date_trunc('hour', datetime) AS hour, count(DISTINCT tweet_id) AS tweets, count(*) AS sentences, avg(sentiment) AS mean FROM cs GROUP BY 1),
k AS (SELECT date_trunc('hour', datetime) AS hour, count(*) AS tag_rows FROM ct GROUP BY 1),
span AS (SELECT min(hour) AS lo, max(hour) AS hi FROM (SELECT hour FROM s UNION ALL SELECT hour FROM k)),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT hours.hour, coalesce(s.tweets, 0) AS tweets, coalesce(s.sentences, 0) AS sentences,
       coalesce(k.tag_rows, 0) AS tag_rows, s.mean
FROM hours LEFT JOIN s ON hours.hour = s.hour LEFT JOIN k ON hours.hour = k.hour
