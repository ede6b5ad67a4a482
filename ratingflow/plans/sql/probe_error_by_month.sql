WITH dated AS (
  SELECT q.movie_id, q.user_id, q.line_no,
         arg_min(r.rating, r.line_no) AS rating, arg_min(r.rated_on, r.line_no) AS rated_on
  FROM Q q JOIN R r ON q.movie_id = r.movie_id AND q.user_id = r.user_id
  GROUP BY q.movie_id, q.user_id, q.line_no
),
scored AS (
  SELECT d.rating, d.rated_on, list_dot_product(mv.features, uv.features) AS prediction
  FROM dated d
  JOIN VM mv ON mv.kind = 'movie' AND mv.id = d.movie_id
  JOIN VM uv ON uv.kind = 'user' AND uv.id = d.user_id
)
SELECT CAST(date_trunc('month', rated_on) AS DATE) AS month, count(*) AS n_scored,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       floor((20000 * count(*) FILTER (WHERE round(prediction) = rating) + count(*)) / (2 * count(*))) / 100.0 AS accuracy_pct
FROM scored GROUP BY 1
