SELECT movie_id, user_id, rated_on, line_no FROM QP
