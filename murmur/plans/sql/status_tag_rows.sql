-- Keyword rows of the sentence rows the batch ingest stores.
WITH p AS (SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
c AS (SELECT id, regexp_replace(replace(replace(replace(replace(text, chr(10), '. '), chr(13), ''), '|', ''), '"', ''), '([.!?]) +', '\1' || chr(10), 'g') AS t FROM p),
pieces AS (SELECT id, trim(piece, ' ') AS sentence, k FROM (SELECT id, unnest(string_split(t, chr(10))) AS piece, unnest(generate_series(1, len(string_split(t, chr(10))))) AS k FROM c)),
s AS (SELECT id, CAST(id AS VARCHAR) AS tweet_id, CAST(row_number() OVER (PARTITION BY id ORDER BY k) - 1 AS INTEGER) AS sentence_line, sentence
      FROM pieces WHERE NOT regexp_matches(sentence, '^[.!? ]*$')),
t AS (SELECT tweet_id, sentence_line, regexp_extract_all(lower(sentence), '[\p{L}\p{N}'']+') AS toks FROM s),
u AS (SELECT tweet_id, sentence_line, toks, unnest(toks) AS w, unnest(generate_series(1, len(toks))) AS i FROM t),
hit AS (SELECT u.tweet_id, u.sentence_line, greatest(-1.0, least(1.0, l.polarity * coalesce(m.factor, 1.0))) AS c
        FROM u JOIN lexicon l ON l.word = u.w LEFT JOIN modifiers m ON u.i > 1 AND m.word = u.toks[u.i - 1]),
scored AS (SELECT s.*, coalesce((SELECT avg(c) FROM hit WHERE hit.tweet_id = s.tweet_id AND hit.sentence_line = s.sentence_line), 0.0) AS sentiment FROM s),
f AS (SELECT id,
       regexp_replace(lower(user.screen_name), '[^\x00-\x7F]', '', 'g') AS user_id,
       date_trunc('second', created_at) AS datetime,
       CASE WHEN entities IS NULL THEN '' ELSE coalesce(regexp_replace(lower(user.location), '[^\x00-\x7F]', '', 'g'), 'none') END AS location
      FROM p),
stored AS (SELECT id, tweet_id, regexp_replace(lower(sentence), '[^\x00-\x7F]', '', 'g') AS sentence, sentiment, min(sentence_line) AS sentence_line
           FROM scored GROUP BY id, tweet_id, regexp_replace(lower(sentence), '[^\x00-\x7F]', '', 'g'), sentiment),
pc AS (SELECT DISTINCT rtrim(piece, '?:!.,;') AS tag, f.datetime, f.user_id AS userid, stored.tweet_id AS tweetid, stored.sentence_line, f.location, stored.sentiment
       FROM (SELECT *, unnest(string_split(sentence, ' ')) AS piece FROM stored WHERE sentiment <> 0) stored JOIN f ON stored.id = f.id)
SELECT * FROM pc WHERE length(tag) > 3 AND NOT starts_with(tag, 'http') AND tag NOT IN ('this', 'that', 'than', 'about', 'from')
