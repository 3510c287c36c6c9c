-- The five labelled edge sets of the current stores.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1), ct AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1),
names AS (SELECT user_id AS userid FROM cs UNION SELECT unnest(string_split(mentions, ' ')) FROM cs UNION SELECT reply_to FROM cs),
loc AS (SELECT user_id, arg_max(location, (datetime, location)) AS location FROM cs WHERE location <> '' GROUP BY user_id),
v AS (
  SELECT 'user:' || userid AS id, 'user' AS label, userid, coalesce(loc.location, '') AS location, NULL::VARCHAR AS tweetid,
         NULL::TIMESTAMPTZ AS createdtime, NULL::INTEGER AS sentenceline, NULL::VARCHAR AS sentence, NULL::DOUBLE AS sentiment, NULL::VARCHAR AS tagword
  FROM names LEFT JOIN loc ON names.userid = loc.user_id WHERE userid NOT IN ('', 'null')
  UNION ALL
  SELECT 'tweet:' || tweet_id, 'tweet', NULL, NULL, tweet_id, max(datetime), NULL, NULL, NULL, NULL FROM cs GROUP BY tweet_id
  UNION ALL
  SELECT 'sentence:' || tweet_id || ':' || sentence_line, 'sentence', NULL, NULL, tweet_id, NULL, sentence_line,
         arg_max(sentence, (datetime, sentence, sentiment)), arg_max(sentiment, (datetime, sentence, sentiment)), NULL
  FROM cs GROUP BY tweet_id, sentence_line
  UNION ALL
  SELECT DISTINCT 'tag:' || tag, 'tag', NULL, NULL, NULL, NULL, NULL, NULL, NULL, tag FROM ct),
e AS (
  SELECT DISTINCT 'user:' || user_id AS src, 'tweet:' || tweet_id AS dst, 'tweeted' AS label, NULL::DOUBLE AS sentiment FROM cs
  UNION ALL
  SELECT DISTINCT 'tweet:' || tweet_id, 'user:' || reply_to, 'repliedto', NULL FROM cs WHERE reply_to NOT IN ('', 'null')
  UNION ALL
  SELECT DISTINCT 'tweet:' || tweet_id, 'user:' || m, 'mentions', NULL
  FROM (SELECT tweet_id, unnest(string_split(mentions, ' ')) AS m FROM cs) WHERE m NOT IN ('', 'null')
  UNION ALL
  SELECT 'tweet:' || tweetid, 'sentence:' || tweetid || ':' || sentence_line, 'containssentence', arg_max(sentiment, datetime)
  FROM ct GROUP BY tweetid, sentence_line
  UNION ALL
  SELECT 'sentence:' || tweetid || ':' || sentence_line, 'tag:' || tag, 'containstag', arg_max(sentiment, datetime)
  FROM ct GROUP BY tweetid, sentence_line, tag),
ev AS (SELECT * FROM e WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))
SELECT * FROM e
