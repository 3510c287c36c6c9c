-- Valid feed lines, late lines and the largest lag per arrival hour.
WITH v AS (SELECT received_at, string_split(regexp_replace(value, '[^\x00-\x7F]', '', 'g'), '~|,~') AS f FROM feed_lines),
ok AS (SELECT received_at, epoch(received_at) - epoch(timezone('UTC', strptime(f[5], '%Y-%m-%d %H:%M:%S+0000'))) AS lag FROM v
       WHERE len(f) = 8 AND f[8] = '' AND regexp_full_match(f[1], '[0-9]+')
         AND regexp_full_match(f[5], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+0000') AND try_strptime(f[5], '%Y-%m-%d %H:%M:%S+0000') IS NOT NULL
         AND f[3] <> ''
         AND list_bool_and(list_transform(string_split(f[3], '@@^%'), lambda e: len(string_split(e, '@@^^')) = 2 AND regexp_full_match(string_split(e, '@@^^')[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))))
SELECT date_trunc('hour', received_at) AS hour, count(*) AS lines, count(*) FILTER (WHERE lag > 60) AS late, CAST(max(floor(lag)) AS BIGINT) AS max_lag
FROM ok GROUP BY 1
