SELECT movie_id, user_id, rating, rated_on, line_no FROM R WHERE movie_id IN (SELECT movie_id FROM P)
