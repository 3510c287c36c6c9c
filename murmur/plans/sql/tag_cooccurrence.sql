-- Pairs of tags used together in at least two sentences.
WITH ct AS (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, a.tweetid, a.datetime, a.sentence_line, a.userid, a.sentiment
          FROM ct a JOIN ct b ON a.tweetid = b.tweetid AND a.datetime = b.datetime AND a.sentence_line = b.sentence_line AND a.tag < b.tag),
per_sentence AS (SELECT tag_a, tag_b, tweetid, datetime, sentence_line, min(userid) AS userid, min(sentiment) AS sentiment
                 FROM pairs GROUP BY ALL)
SELECT tag_a, tag_b, count(*) AS sentences, count(DISTINCT userid) AS users, avg(sentiment) AS mean
FROM per_sentence GROUP BY tag_a, tag_b HAVING count(*) >= 2
