-- Current tag rows inside the default window (now = 2026-03-29 12:30 UTC).
SELECT tag, datetime, userid, tweetid, sentence_line, location, sentiment FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00'
