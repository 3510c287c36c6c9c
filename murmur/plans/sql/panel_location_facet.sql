-- Ten most frequent locations in the default window, with the rows outside them.
WITH r AS (SELECT * FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00'),
c AS (SELECT location, count(*) AS hits FROM r GROUP BY location),
top AS (SELECT row_number() OVER (ORDER BY hits DESC, location ASC) AS rank, location, hits FROM c ORDER BY rank LIMIT 10)
SELECT rank, location, hits, (SELECT count(*) FROM r) - (SELECT sum(hits) FROM top) AS other FROM top
