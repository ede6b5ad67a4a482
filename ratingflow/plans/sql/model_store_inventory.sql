WITH paths AS (SELECT model_path FROM META UNION SELECT model_path FROM model_factors),
counts AS (
  SELECT f.model_path,
         count(*) FILTER (WHERE v.kind = 'movie') AS n_movie_vectors,
         count(*) FILTER (WHERE v.kind = 'user') AS n_user_vectors,
         count(*) FILTER (WHERE len(f.features) <> m.rank) AS bad_len
  FROM model_factors f
  LEFT JOIN META m ON f.model_path = m.model_path
  LEFT JOIN V v ON v.model_path = f.model_path AND v.id = CAST(f.id AS INTEGER) AND
       ((v.kind = 'movie' AND f.side IN ('data/user', 'itemFactors')) OR (v.kind = 'user' AND f.side IN ('data/product', 'userFactors')))
  GROUP BY f.model_path
)
SELECT p.model_path, m.class, m.rank,
       coalesce(c.n_movie_vectors, 0) AS n_movie_vectors,
       coalesce(c.n_user_vectors, 0) AS n_user_vectors,
       coalesce(m.class IS NOT NULL AND m.rank IS NOT NULL AND coalesce(c.n_movie_vectors, 0) > 0
                AND coalesce(c.n_user_vectors, 0) > 0 AND coalesce(c.bad_len, 0) = 0, false) AS loadable
FROM paths p LEFT JOIN META m ON p.model_path = m.model_path LEFT JOIN counts c ON p.model_path = c.model_path
