-- Current state of the tag table: latest written_at per primary key.
SELECT * FROM tag_store
QUALIFY row_number() OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line ORDER BY written_at DESC) = 1
