-- Share of word tokens the lexicon scores, per language.
WITH p AS (SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
tok AS (SELECT id, lang, regexp_extract_all(lower(text), '[\p{L}\p{N}'']+') AS toks FROM p),
m AS (SELECT id, count(*) AS matched FROM (SELECT id, unnest(toks) AS w FROM tok) JOIN lexicon ON lexicon.word = w GROUP BY id)
SELECT lang, count(*) AS posts, sum(len(toks)) AS tokens, sum(coalesce(matched, 0)) AS matched,
       CASE WHEN sum(len(toks)) > 0 THEN sum(coalesce(matched, 0)) / sum(len(toks)) END AS share,
       count(*) FILTER (WHERE coalesce(matched, 0) > 0) AS scored_posts
FROM tok LEFT JOIN m USING (id) GROUP BY lang
