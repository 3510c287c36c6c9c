-- Rows per 10-minute bucket over the default window, empty buckets included.
WITH r AS (SELECT * FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1) WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00'),
b AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-28 12:00:00+00', TIMESTAMPTZ '2026-03-29 12:50:00+00', INTERVAL 10 MINUTE)) AS bucket_start)
SELECT b.bucket_start, count(r.tag) AS hits
FROM b LEFT JOIN r ON r.datetime >= b.bucket_start AND r.datetime < b.bucket_start + INTERVAL 10 MINUTE
GROUP BY b.bucket_start
