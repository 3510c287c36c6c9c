-- One typed row per sentence entry of every valid feed line.
WITH v AS (SELECT value, received_at, regexp_replace(value, '[^\x00-\x7F]', '', 'g') AS a FROM feed_lines),
f AS (SELECT value, received_at, string_split(a, '~|,~') AS f FROM v),
chk AS (SELECT *, string_split(f[3], '@@^%') AS ents,
          CASE WHEN len(f) <> 8 OR f[8] <> '' THEN 'field_count'
               WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_id'
               WHEN NOT regexp_full_match(f[5], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+0000') OR try_strptime(f[5], '%Y-%m-%d %H:%M:%S+0000') IS NULL THEN 'bad_time'
               WHEN f[3] = '' THEN 'no_sentences'
               WHEN NOT list_bool_and(list_transform(string_split(f[3], '@@^%'), lambda e: len(string_split(e, '@@^^')) = 2 AND regexp_full_match(string_split(e, '@@^^')[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_score'
          END AS reason
        FROM f),
ent AS (SELECT received_at, f[1] AS tweet_id, f[2] AS user_id, CAST(k - 1 AS INTEGER) AS entry_pos,
               string_split(e, '@@^^')[1] AS sentence, CAST(string_split(e, '@@^^')[2] AS DOUBLE) AS sentiment,
               f[4] AS location, timezone('UTC', strptime(f[5], '%Y-%m-%d %H:%M:%S+0000')) AS datetime, f[6] AS reply_to, f[7] AS mentions, f[8] AS retweet,
               CAST(list_position(list_transform(ents, lambda x: string_split(x, '@@^^')[1]), string_split(e, '@@^^')[1]) - 1 AS INTEGER) AS sentence_line
        FROM (SELECT *, unnest(ents) AS e, unnest(generate_series(1, len(ents))) AS k FROM chk WHERE reason IS NULL))
SELECT received_at, tweet_id, user_id, entry_pos, sentence, sentiment, location, datetime, reply_to, mentions FROM ent
