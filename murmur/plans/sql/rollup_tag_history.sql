-- Use and polarity per minute, hour and day: of each tag, and of all tags together.
WITH g AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC, location DESC, sentiment DESC) = 1),
b AS (SELECT unnest(['minute', 'hour', 'day']) AS grain, datetime, tag, sentiment FROM g)
SELECT grain, date_trunc(grain, datetime) AS bucket_start, tag, count(*) AS hits, round(CAST(sum(CAST(sentiment AS DECIMAL(30, 18))) AS DOUBLE), 9) AS sum, min(sentiment) AS min, max(sentiment) AS max
FROM b GROUP BY GROUPING SETS ((grain, date_trunc(grain, datetime), tag), (grain, date_trunc(grain, datetime)))
