-- Distinct tag rows and mean polarity per 10-minute window and tag.
SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS window_start, tag, count(*) AS hits, avg(sentiment) AS mean
FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) GROUP BY 1, 2
