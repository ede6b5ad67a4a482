SELECT movie_id, user_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       arg_min(rating, (line_no, rating)) AS first_rating,
       arg_max(rating, (line_no, rating)) AS last_rating
FROM R GROUP BY movie_id, user_id HAVING count(*) >= 2
