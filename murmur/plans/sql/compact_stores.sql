-- Rows before and after compaction per store.
SELECT 'sentence_store' AS "table", (SELECT count(*) FROM sentence_store) AS rows_before,
       (SELECT count(*) FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1)) AS rows_after,
       (SELECT count(*) FROM sentence_store) - (SELECT count(*) FROM (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1)) AS keys_dropped
UNION ALL
SELECT 'tag_store', (SELECT count(*) FROM tag_store), (SELECT count(*) FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1)),
       (SELECT count(*) FROM tag_store) - (SELECT count(*) FROM (SELECT * FROM tag_store QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1))
