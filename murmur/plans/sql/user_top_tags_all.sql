-- Every user's three main tags.
SELECT userid, rank, tag, n FROM (
  SELECT userid, tag, count(DISTINCT (tweetid, sentence_line)) AS n,
         row_number() OVER (PARTITION BY userid ORDER BY count(DISTINCT (tweetid, sentence_line)) DESC, tag ASC) AS rank
  FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) GROUP BY userid, tag)
WHERE rank <= 3
