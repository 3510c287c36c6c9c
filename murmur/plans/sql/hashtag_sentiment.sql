-- Use and mean polarity of '#' tags.
SELECT tag, count(*) AS hits, count(DISTINCT tweetid) AS tweets, count(DISTINCT userid) AS users, avg(sentiment) AS mean
FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE starts_with(tag, '#') GROUP BY tag
