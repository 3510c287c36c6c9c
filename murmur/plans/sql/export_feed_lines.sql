-- One feed record per (post, arrival time) of the current sentence table.
WITH cs AS (SELECT * FROM sentence_store QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY written_at DESC) = 1),
g AS (SELECT tweet_id, datetime,
        arg_min(struct_pack(user_id := user_id, location := location, reply_to := reply_to, mentions := mentions),
                (sentence_line, user_id, location, reply_to, mentions)) AS p,
        string_agg(regexp_replace(sentence, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '@@^^' || CAST(sentiment AS VARCHAR), '@@^%'
                   ORDER BY sentence_line, sentence, sentiment) AS s
      FROM cs GROUP BY tweet_id, datetime)
SELECT tweet_id, datetime,
       regexp_replace(tweet_id, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' ||
       regexp_replace(p.user_id, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' || s || '~|,~' ||
       regexp_replace(p.location, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' ||
       strftime(datetime, '%Y-%m-%d %H:%M:%S') || '+0000~|,~' ||
       regexp_replace(p.reply_to, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' ||
       regexp_replace(p.mentions, '~[|],~|@@\^%|@@\^\^|\n|\r', '', 'g') || '~|,~' AS value
FROM g
