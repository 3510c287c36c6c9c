-- Distinct tag rows and posts per 10-minute window.
SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS window_start, count(*) AS hits, count(DISTINCT tweetid) AS tweets
FROM (SELECT DISTINCT tag, datetime, userid, tweetid, sentence_line FROM tag_store) GROUP BY 1
