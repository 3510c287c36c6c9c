-- Twenty most frequent tags of the default window.
SELECT row_number() OVER (ORDER BY count(*) DESC, tag ASC) AS rank, tag, count(*) AS hits
FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00' GROUP BY tag ORDER BY rank LIMIT 20
