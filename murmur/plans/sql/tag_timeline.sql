-- The busiest keyword's current rows, newest first.
WITH ct AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1),
top AS (SELECT tag FROM ct GROUP BY tag ORDER BY count(*) DESC, tag ASC LIMIT 1)
SELECT row_number() OVER (ORDER BY datetime DESC, userid ASC, tweetid ASC, sentence_line ASC) AS position,
       datetime, userid, tweetid, sentence_line, location, sentiment
FROM ct WHERE tag = (SELECT tag FROM top)
