-- Numbered sentences of every post's cleaned text.
WITH p AS (SELECT id, text FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
c AS (SELECT id, regexp_replace(replace(replace(replace(replace(text, chr(10), '. '), chr(13), ''), '|', ''), '"', ''), '([.!?]) +', '\1' || chr(10), 'g') AS t FROM p),
pieces AS (SELECT id, trim(piece, ' ') AS sentence, k FROM (SELECT id, unnest(string_split(t, chr(10))) AS piece, unnest(generate_series(1, len(string_split(t, chr(10))))) AS k FROM c))
SELECT CAST(id AS VARCHAR) AS tweet_id, CAST(row_number() OVER (PARTITION BY id ORDER BY k) - 1 AS INTEGER) AS sentence_line, sentence
FROM pieces WHERE NOT regexp_matches(sentence, '^[.!? ]*$')
