SELECT movie_id, user_id, count(*) AS n_lines FROM Q GROUP BY movie_id, user_id HAVING count(*) >= 2
