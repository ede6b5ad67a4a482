SELECT movie_id, CAST((i - 1) // 100 AS INTEGER) AS chunk, list(user_id ORDER BY user_id) AS user_ids
FROM (SELECT movie_id, user_id, row_number() OVER (PARTITION BY movie_id ORDER BY user_id) AS i FROM P)
GROUP BY movie_id, (i - 1) // 100
