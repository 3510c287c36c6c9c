-- Posts (latest delivery) in English.
SELECT id, arg_max(lang, received_at) AS lang FROM statuses GROUP BY id HAVING arg_max(lang, received_at) = 'en'
