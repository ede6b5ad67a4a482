WITH VA AS (SELECT * FROM V WHERE kind IS NOT NULL),
models AS (SELECT model_path, CAST(max(len(features)) AS INTEGER) AS rank FROM VA GROUP BY model_path),
SA AS (
  SELECT mv.model_path, p.rating, list_dot_product(mv.features, uv.features) AS prediction
  FROM P p
  JOIN VA mv ON mv.kind = 'movie' AND mv.id = p.movie_id
  JOIN VA uv ON uv.kind = 'user' AND uv.id = p.user_id AND uv.model_path = mv.model_path
),
metrics AS (
  SELECT model_path, count(*) AS n_scored,
         sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
         floor((20000 * count(*) FILTER (WHERE round(prediction) = rating) + count(*)) / (2 * count(*))) / 100.0 AS accuracy_pct
  FROM SA GROUP BY model_path
)
SELECT m.model_path, m.rank, coalesce(x.n_scored, 0) AS n_scored, x.rmse, x.accuracy_pct
FROM models m LEFT JOIN metrics x ON m.model_path = x.model_path
