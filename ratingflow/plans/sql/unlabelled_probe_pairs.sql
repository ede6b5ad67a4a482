SELECT q.movie_id, q.user_id, q.line_no FROM Q q
WHERE NOT EXISTS (SELECT 1 FROM R r WHERE r.movie_id = q.movie_id AND r.user_id = q.user_id)
