WITH s AS (
  SELECT * FROM sentence_store
  QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1
),
addressed AS (
  SELECT DISTINCT user_id, tweet_id, name
  FROM (
    SELECT user_id, tweet_id, reply_to AS name FROM s
    UNION ALL
    SELECT user_id, tweet_id, unnest(string_split(mentions, ' ')) FROM s
  )
  WHERE name NOT IN ('', 'null') AND name <> user_id
),
about AS (SELECT DISTINCT tag, userid AS user_id, tweetid AS tweet_id FROM tag_store),
counted AS (
  SELECT tag, name AS userid, count(DISTINCT user_id) AS authors, count(*) AS posts
  FROM about JOIN addressed USING (user_id, tweet_id)
  GROUP BY ALL
)
SELECT tag, CAST(row_number() OVER w AS INTEGER) AS rank, userid, authors, posts
FROM counted
WINDOW w AS (PARTITION BY tag ORDER BY authors DESC, posts DESC, userid)
QUALIFY rank <= 10
