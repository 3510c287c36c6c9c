-- Rows and distinct posts landed per write batch of each store.
SELECT 'sentence_store' AS "table", written_at, count(*) AS "rows", count(DISTINCT tweet_id) AS tweets
FROM sentence_store GROUP BY written_at
UNION ALL
SELECT 'tag_store', written_at, count(*), count(DISTINCT tweetid) FROM tag_store GROUP BY written_at
