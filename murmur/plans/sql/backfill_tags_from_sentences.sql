-- Tag rows implied by the current sentence table.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
p AS (SELECT DISTINCT rtrim(piece, '?:!.,;') AS tag, datetime, user_id, tweet_id, sentence_line, location, sentiment
      FROM (SELECT *, unnest(string_split(sentence, ' ')) AS piece FROM cs WHERE sentiment <> 0))
SELECT tag, datetime, user_id AS userid, tweet_id AS tweetid, sentence_line, location, sentiment FROM p
WHERE length(tag) > 3 AND NOT starts_with(tag, 'http') AND tag NOT IN ('this', 'that', 'than', 'about', 'from')
