-- Hits, top locations and top tags of all tag rows, for each span that ends at the next full hour.
WITH g AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC, location DESC, sentiment DESC) = 1),
spans AS (SELECT * FROM (VALUES ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE), ('1h', INTERVAL 1 HOUR), ('6h', INTERVAL 6 HOUR), ('12h', INTERVAL 12 HOUR), ('24h', INTERVAL 24 HOUR),
    ('7d', INTERVAL 7 DAY), ('30d', INTERVAL 30 DAY), ('90d', INTERVAL 90 DAY), ('1y', INTERVAL 365 DAY), ('5y', INTERVAL 1825 DAY)) AS s(span, back)),
r AS (SELECT span, location, tag, sentiment FROM spans LEFT JOIN g ON datetime BETWEEN TIMESTAMP '2026-03-29 12:00:00' - back AND TIMESTAMP '2026-03-29 13:00:00'),
p AS (SELECT span, 'hits' AS panel, NULL AS value, sentiment FROM r UNION ALL SELECT span, 'locations', location, sentiment FROM r WHERE tag IS NOT NULL
      UNION ALL SELECT span, 'tags', tag, sentiment FROM r WHERE tag IS NOT NULL),
c AS (SELECT span, panel, value, count(sentiment) AS hits, round(avg(sentiment), 9) AS mean FROM p GROUP BY span, panel, value)
SELECT span, panel, CAST(row_number() OVER (PARTITION BY span, panel ORDER BY hits DESC, value) AS INTEGER) AS rank, value, hits, mean
FROM c QUALIFY rank <= CASE panel WHEN 'tags' THEN 20 ELSE 10 END
