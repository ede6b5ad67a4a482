SELECT p.movie_id, p.user_id, p.line_no,
       CASE WHEN mv.id IS NULL AND uv.id IS NULL THEN 'both' WHEN mv.id IS NULL THEN 'movie' ELSE 'user' END AS missing
FROM P p
LEFT JOIN (SELECT id FROM VM WHERE kind = 'movie') mv ON mv.id = p.movie_id
LEFT JOIN (SELECT id FROM VM WHERE kind = 'user') uv ON uv.id = p.user_id
WHERE mv.id IS NULL OR uv.id IS NULL
