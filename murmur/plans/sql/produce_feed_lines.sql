-- One scored, delimited feed record per post (latest delivery), lower-cased.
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
packed AS (SELECT id, string_agg(regexp_replace(sentence, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '@@^^' || CAST(sentiment AS VARCHAR), '@@^%' ORDER BY sentence_line) AS s
           FROM scored GROUP BY id)
SELECT p.id AS tweet_id, lower(
    regexp_replace(CAST(p.id AS VARCHAR), '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' ||
    coalesce(regexp_replace(p.user.screen_name, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g'), '') || '~|,~' || packed.s || '~|,~' ||
    regexp_replace(CASE WHEN p.entities IS NULL THEN '' ELSE coalesce(p.user.location, 'none') END, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' ||
    strftime(p.created_at, '%Y-%m-%d %H:%M:%S') || '+0000~|,~' ||
    regexp_replace(CASE WHEN p.entities IS NULL THEN '' ELSE coalesce(p.in_reply_to_screen_name, '') END, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' ||
    regexp_replace(CASE WHEN p.entities IS NULL THEN '' ELSE coalesce(array_to_string(list_transform(p.entities.user_mentions, lambda m: m.screen_name), ' '), '') END, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~'
  ) AS value
FROM p JOIN packed ON packed.id = p.id
