-- Daily use and mean polarity per tag.
SELECT tag, CAST(datetime AS DATE) AS day, count(*) AS hits, count(DISTINCT userid) AS users,
       avg(sentiment) AS mean, count(*) FILTER (WHERE sentiment > 0) AS positive,
       count(*) FILTER (WHERE sentiment < 0) AS negative
FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) GROUP BY tag, CAST(datetime AS DATE)
