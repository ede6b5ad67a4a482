SELECT DISTINCT t.movie_id, t.user_id FROM T t JOIN P p ON t.movie_id = p.movie_id AND t.user_id = p.user_id
