-- Users reachable from pulse_wire_daily within 3 reply or mention links, with the fewest hops.
WITH RECURSIVE cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
users AS (SELECT userid FROM (SELECT user_id AS userid FROM cs UNION SELECT unnest(string_split(mentions, ' ')) FROM cs UNION SELECT reply_to FROM cs)
          WHERE userid NOT IN ('', 'null')),
links AS (SELECT DISTINCT src, dst FROM (
            SELECT user_id AS src, unnest(list_concat([reply_to], string_split(mentions, ' '))) AS dst FROM cs WHERE user_id IN (SELECT userid FROM users))
          WHERE dst IN (SELECT userid FROM users) AND dst <> src),
r(userid, hops) AS (
  SELECT userid, 0 FROM users WHERE userid = 'pulse_wire_daily'
  UNION
  SELECT links.dst, r.hops + 1 FROM r JOIN links ON links.src = r.userid WHERE r.hops < 3)
SELECT userid, CAST(min(hops) AS INTEGER) AS hops FROM r WHERE userid <> 'pulse_wire_daily' GROUP BY userid
