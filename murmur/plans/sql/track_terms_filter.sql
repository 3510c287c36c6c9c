-- Posts matching every word of a tracked term.
WITH p AS (SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
terms AS (SELECT DISTINCT array_to_string(w, ' ') AS term, w FROM (
            SELECT list_filter(string_split_regex(regexp_replace(lower(trim(term)), '^#', ''), ' +'), lambda x: x <> '') AS w FROM tracked_terms)
          WHERE len(w) > 0),
tok AS (SELECT id, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}'']+')) AS toks FROM p)
SELECT tok.id AS tweet_id, terms.term FROM tok, terms WHERE list_has_all(tok.toks, terms.w)
