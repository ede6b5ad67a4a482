SELECT movie_id, user_id,
       arg_min(rating, (line_no, rating)) AS rating,
       arg_min(rated_on, (line_no, rating)) AS rated_on,
       min(line_no) AS line_no
FROM R GROUP BY movie_id, user_id
