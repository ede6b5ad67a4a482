SELECT movie_id, list(user_id ORDER BY user_id) AS user_ids FROM P GROUP BY movie_id
