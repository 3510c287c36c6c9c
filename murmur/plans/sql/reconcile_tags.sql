-- Keys where stored tag rows disagree with the tags the current sentences imply.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1), ct AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1),
p AS (SELECT DISTINCT rtrim(piece, '?:!.,;') AS tag, datetime, user_id AS userid, tweet_id AS tweetid, sentence_line, location, sentiment
      FROM (SELECT *, unnest(string_split(sentence, ' ')) AS piece FROM cs WHERE sentiment <> 0)),
ex AS (SELECT * FROM p WHERE length(tag) > 3 AND NOT starts_with(tag, 'http') AND tag NOT IN ('this', 'that', 'than', 'about', 'from'))
SELECT coalesce(ex.tag, ct.tag) AS tag, coalesce(ex.datetime, ct.datetime) AS datetime, coalesce(ex.userid, ct.userid) AS userid,
       coalesce(ex.tweetid, ct.tweetid) AS tweetid, coalesce(ex.sentence_line, ct.sentence_line) AS sentence_line,
       CASE WHEN ct.tag IS NULL THEN 'missing' WHEN ex.tag IS NULL THEN 'orphan' ELSE 'differs' END AS status
FROM ex FULL OUTER JOIN ct ON ex.tag = ct.tag AND ex.datetime = ct.datetime AND ex.userid = ct.userid AND ex.tweetid = ct.tweetid AND ex.sentence_line = ct.sentence_line
WHERE ct.tag IS NULL OR ex.tag IS NULL OR ex.location IS DISTINCT FROM ct.location OR ex.sentiment IS DISTINCT FROM ct.sentiment
