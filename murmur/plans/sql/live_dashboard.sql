WITH feed_tags AS (
  -- Keyword rows of the sentence table the feed lines settle to.
  WITH v AS (SELECT value, received_at, regexp_replace(value, '[^\x00-\x7F]', '', 'g') AS a FROM feed_lines),
  f AS (SELECT value, received_at, string_split(a, '~|,~') AS f FROM v),
  chk AS (SELECT *, string_split(f[3], '@@^%') AS ents,
            CASE WHEN len(f) <> 8 OR f[8] <> '' THEN 'field_count'
                 WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_id'
                 WHEN NOT regexp_full_match(f[5], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+0000') OR try_strptime(f[5], '%Y-%m-%d %H:%M:%S+0000') IS NULL THEN 'bad_time'
                 WHEN f[3] = '' THEN 'no_sentences'
                 WHEN NOT list_bool_and(list_transform(string_split(f[3], '@@^%'), lambda e: len(string_split(e, '@@^^')) = 2 AND regexp_full_match(string_split(e, '@@^^')[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_score'
            END AS reason
          FROM f),
  ent AS (SELECT received_at, f[1] AS tweet_id, f[2] AS user_id, CAST(k - 1 AS INTEGER) AS entry_pos,
                 string_split(e, '@@^^')[1] AS sentence, CAST(string_split(e, '@@^^')[2] AS DOUBLE) AS sentiment,
                 f[4] AS location, timezone('UTC', strptime(f[5], '%Y-%m-%d %H:%M:%S+0000')) AS datetime, f[6] AS reply_to, f[7] AS mentions, f[8] AS retweet,
                 CAST(list_position(list_transform(ents, lambda x: string_split(x, '@@^^')[1]), string_split(e, '@@^^')[1]) - 1 AS INTEGER) AS sentence_line
          FROM (SELECT *, unnest(ents) AS e, unnest(generate_series(1, len(ents))) AS k FROM chk WHERE reason IS NULL)),
  cs AS (SELECT * FROM ent QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY received_at DESC, entry_pos DESC) = 1),
  pc AS (SELECT DISTINCT rtrim(piece, '?:!.,;') AS tag, datetime, user_id AS userid, tweet_id AS tweetid, sentence_line, location, sentiment
         FROM (SELECT *, unnest(string_split(sentence, ' ')) AS piece FROM cs WHERE sentiment <> 0))
  SELECT * FROM pc WHERE length(tag) > 3 AND NOT starts_with(tag, 'http') AND tag NOT IN ('this', 'that', 'than', 'about', 'from')
),
found AS (
  SELECT * FROM feed_tags
  WHERE datetime BETWEEN TIMESTAMPTZ '2026-03-28 12:00:00+00' AND TIMESTAMPTZ '2026-03-29 13:00:00+00'
),
buckets AS (
  SELECT i, TIMESTAMP '2026-03-28 12:00:00' + i * INTERVAL 10 MINUTE AS bucket_start FROM range(150) AS r(i)
),
places AS (
  SELECT location, count(*) AS hits, row_number() OVER (ORDER BY count(*) DESC, location) AS place
  FROM found GROUP BY location
),
words AS (
  SELECT tag, count(*) AS hits, avg(CAST(sentiment AS DECIMAL(30, 18))) AS mean,
    row_number() OVER (ORDER BY count(*) DESC, tag) AS place
  FROM found GROUP BY tag
)
SELECT 'hits' AS panel, 1 AS rank, NULL AS value, count(*) AS hits, CAST(NULL AS DOUBLE) AS mean FROM found
UNION ALL
SELECT 'histogram', CAST(i + 1 AS INTEGER), strftime(bucket_start, '%Y-%m-%d %H:%M:%S'), count(found.tag), NULL
FROM buckets
LEFT JOIN found ON time_bucket(INTERVAL 10 MINUTE, found.datetime AT TIME ZONE 'UTC') = bucket_start
GROUP BY i, bucket_start
UNION ALL
SELECT 'locations', CAST(place AS INTEGER), location, hits, NULL FROM places WHERE place <= 10
UNION ALL
SELECT 'tags', CAST(place AS INTEGER), tag, hits, round(CAST(mean AS DOUBLE), 9) FROM words WHERE place <= 20
