SELECT q.movie_id, q.user_id, q.rated_on, q.line_no, list_dot_product(mv.features, uv.features) AS prediction
FROM QP q
JOIN VM mv ON mv.kind = 'movie' AND mv.id = q.movie_id
JOIN VM uv ON uv.kind = 'user' AND uv.id = q.user_id
