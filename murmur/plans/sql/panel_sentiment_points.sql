-- Newest 100,000 (time, polarity) points of the default window.
SELECT datetime, sentiment, tag, userid, tweetid, sentence_line FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00'
ORDER BY datetime DESC, tag, userid, tweetid, sentence_line LIMIT 100000
