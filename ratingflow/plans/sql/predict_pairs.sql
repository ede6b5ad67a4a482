SELECT movie_id, user_id, line_no, prediction FROM S
