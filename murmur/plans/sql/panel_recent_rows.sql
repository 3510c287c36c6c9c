-- Newest 125 rows of the default window in pages of 25.
SELECT position, (position - 1) // 25 AS page, datetime, location, sentiment, tag, userid, tweetid, sentence_line FROM (
  SELECT row_number() OVER (ORDER BY datetime DESC, tag, userid, tweetid, sentence_line) AS position, *
  FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00') WHERE position <= 125
