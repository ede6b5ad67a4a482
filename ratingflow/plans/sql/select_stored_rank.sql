WITH VA AS (SELECT * FROM V WHERE kind IS NOT NULL),
models AS (SELECT model_path, CAST(max(len(features)) AS INTEGER) AS rank FROM VA GROUP BY model_path),
SA AS (
  SELECT mv.model_path, p.rating, list_dot_product(mv.features, uv.features) AS prediction
  FROM P p
  JOIN VA mv ON mv.kind = 'movie' AND mv.id = p.movie_id
  JOIN VA uv ON uv.kind = 'user' AND uv.id = p.user_id AND uv.model_path = mv.model_path
),
metrics AS (
  SELECT m.model_path, m.rank, coalesce(count(s.rating), 0) AS n_scored,
         sqrt(avg((s.rating - s.prediction) * (s.rating - s.prediction))) AS rmse,
         CASE WHEN count(s.rating) > 0 THEN
           floor((20000 * count(*) FILTER (WHERE round(s.prediction) = s.rating) + count(s.rating)) / (2 * count(s.rating))) / 100.0 END AS accuracy_pct
  FROM models m LEFT JOIN SA s ON s.model_path = m.model_path GROUP BY m.model_path, m.rank
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY rank, model_path) AS pos,
         rmse > lag(rmse) OVER (ORDER BY rank, model_path) AS rise
  FROM metrics
),
stop AS (SELECT min(pos) FILTER (WHERE rise) AS stop_pos, max(pos) AS last_pos FROM ordered)
SELECT model_path, rank, n_scored, rmse, accuracy_pct,
       CASE WHEN stop_pos IS NULL THEN pos = last_pos ELSE pos = stop_pos - 1 END AS chosen
FROM ordered, stop
WHERE stop_pos IS NULL OR pos <= stop_pos
