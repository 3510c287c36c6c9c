-- Per tag, mean polarity in the last 24 full hours and in the 24 before them.
WITH g AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC, location DESC, sentiment DESC) = 1),
w AS (SELECT tag, sentiment, datetime >= TIMESTAMP '2026-03-28 12:00:00' AS cur FROM g WHERE datetime >= TIMESTAMP '2026-03-27 12:00:00' AND datetime < TIMESTAMP '2026-03-29 12:00:00'),
m AS (SELECT tag, count(*) FILTER (NOT cur) AS prev_hits, count(*) FILTER (cur) AS cur_hits, avg(sentiment) FILTER (NOT cur) AS p, avg(sentiment) FILTER (cur) AS c FROM w GROUP BY tag)
SELECT tag, prev_hits, cur_hits, round(p, 12) AS prev_mean, round(c, 12) AS cur_mean, round(c - p, 12) AS shift, coalesce(round(p, 12) >= 0 AND round(c, 12) < 0, false) AS turned_negative FROM m
