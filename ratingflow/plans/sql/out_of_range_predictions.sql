SELECT movie_id, user_id, line_no, rating, prediction FROM S WHERE prediction < 1 OR prediction > 5
