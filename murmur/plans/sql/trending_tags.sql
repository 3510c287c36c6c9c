-- Tags rising fastest: last 24 hours against the 24 before (now = 2026-03-29 12:30 UTC).
WITH ct AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1),
c AS (SELECT tag,
        count(*) FILTER (WHERE datetime >= TIMESTAMPTZ '2026-03-28 12:00:00+00' AND datetime < TIMESTAMPTZ '2026-03-29 12:00:00+00') AS cur,
        count(*) FILTER (WHERE datetime >= TIMESTAMPTZ '2026-03-27 12:00:00+00' AND datetime < TIMESTAMPTZ '2026-03-28 12:00:00+00') AS prev
      FROM ct GROUP BY tag)
SELECT row_number() OVER (ORDER BY (cur + 1) / (prev + 1) DESC, cur DESC, tag ASC) AS rank, tag, cur, prev,
       (cur + 1.0) / (prev + 1.0) AS growth
FROM c WHERE cur >= 5 ORDER BY rank LIMIT 20
