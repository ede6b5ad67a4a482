SELECT movie_id, user_id, rating FROM R
