-- First delivery of every post, with its number of deliveries.
SELECT id, arg_min(user.screen_name, received_at) AS screen_name, arg_min(created_at, received_at) AS created_at,
       min(received_at) AS received_at, count(*) AS deliveries
FROM statuses GROUP BY id
