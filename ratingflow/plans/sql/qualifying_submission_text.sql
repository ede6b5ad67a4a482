WITH headers AS (
  SELECT file_name, line_no, CAST(header_id AS VARCHAR) || ':' AS line FROM block_lines
  WHERE file_name = 'qualifying.txt' AND is_header
),
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM T GROUP BY movie_id),
scored AS (
  SELECT q.line_no, list_dot_product(mv.features, uv.features) AS prediction
  FROM QP q
  JOIN VM mv ON mv.kind = 'movie' AND mv.id = q.movie_id
  JOIN VM uv ON uv.kind = 'user' AND uv.id = q.user_id
),
pairs AS (
  SELECT 'qualifying.txt' AS file_name, q.line_no,
         printf('%.4f', coalesce(CASE WHEN s.prediction IS NOT NULL THEN least(greatest(s.prediction, 1.0), 5.0) END, m.movie_mean, (SELECT avg(rating) FROM T))) AS line
  FROM QP q LEFT JOIN scored s ON s.line_no = q.line_no LEFT JOIN movie_means m ON m.movie_id = q.movie_id
)
SELECT file_name, line_no, line FROM headers UNION ALL SELECT file_name, line_no, line FROM pairs
