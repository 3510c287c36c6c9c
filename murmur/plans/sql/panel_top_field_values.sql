-- Ten most frequent values of each shown field among the newest 125 rows of the default window.
WITH r AS (SELECT * FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00' ORDER BY datetime DESC, tag, userid, tweetid, sentence_line LIMIT 125),
v AS (SELECT 'location' AS field, location AS value FROM r UNION ALL SELECT 'sentiment', CAST(sentiment AS VARCHAR) FROM r
      UNION ALL SELECT 'tag', tag FROM r UNION ALL SELECT 'userid', userid FROM r),
c AS (SELECT field, value, count(*) AS hits FROM v GROUP BY field, value)
SELECT field, rank, value, hits FROM (
  SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY hits DESC, value ASC) AS INTEGER) AS rank, value, hits FROM c)
WHERE rank <= 10
