WITH seen AS (
  SELECT
    regexp_replace(lower("user".screen_name), '[^\x00-\x7F]', '', 'g') AS user_id,
    received_at,
    max(coalesce(regexp_replace(lower("user".location), '[^\x00-\x7F]', '', 'g'), 'none')) AS location
  FROM statuses
  WHERE "user".screen_name IS NOT NULL
  GROUP BY ALL
),
compared AS (
  SELECT *, lag(location) OVER (PARTITION BY user_id ORDER BY received_at) AS before FROM seen
)
SELECT
  user_id,
  received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS valid_to,
  location
FROM compared
WHERE before IS DISTINCT FROM location
