-- Per user: contacts, and pairs of contacts that are in contact with each other.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
users AS (SELECT userid FROM (SELECT user_id AS userid FROM cs UNION SELECT unnest(string_split(mentions, ' ')) FROM cs UNION SELECT reply_to FROM cs)
          WHERE userid NOT IN ('', 'null')),
links AS (SELECT DISTINCT src, dst FROM (
            SELECT user_id AS src, unnest(list_concat([reply_to], string_split(mentions, ' '))) AS dst FROM cs WHERE user_id IN (SELECT userid FROM users))
          WHERE dst IN (SELECT userid FROM users) AND dst <> src),
c AS (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links),
n AS (SELECT a AS userid, count(*) AS contacts FROM c GROUP BY a),
t AS (SELECT x.a AS userid, count(*) AS triangles FROM c x JOIN c y ON x.a = y.a AND x.b < y.b JOIN c z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT userid, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN 2 * coalesce(triangles, 0) / (contacts * (contacts - 1)) END AS closeness
FROM users LEFT JOIN n USING (userid) LEFT JOIN t USING (userid)
