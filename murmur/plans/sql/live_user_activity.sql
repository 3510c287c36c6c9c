-- Distinct posts per hour of writing and author handle.
SELECT date_trunc('hour', created_at) AS window_start, user.screen_name AS screen_name, count(DISTINCT id) AS posts FROM statuses GROUP BY 1, 2
