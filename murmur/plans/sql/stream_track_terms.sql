-- Matching posts per hour of writing and tracked term; of a post's deliveries the first counts.
WITH terms AS (SELECT DISTINCT array_to_string(w, ' ') AS term, w FROM (
            SELECT list_filter(string_split_regex(regexp_replace(lower(trim(term)), '^#', ''), ' +'), lambda x: x <> '') AS w FROM tracked_terms)
          WHERE len(w) > 0),
tok AS (SELECT id, created_at, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}'']+')) AS toks
        FROM (SELECT DISTINCT ON (id) * FROM statuses ORDER BY id, received_at))
SELECT date_trunc('hour', created_at) AS window_start, terms.term, count(DISTINCT tok.id) AS posts
FROM tok, terms WHERE list_has_all(tok.toks, terms.w) GROUP BY 1, 2
