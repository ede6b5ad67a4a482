WITH L AS (SELECT DISTINCT user_id, movie_id FROM P WHERE rating >= 4),
U AS (SELECT user_id, count(*) AS n_liked FROM L GROUP BY user_id),
SCORES AS (
  SELECT mv.model_path, uv.id AS user_id, mv.id AS movie_id, list_dot_product(mv.features, uv.features) AS score
  FROM V mv
  JOIN V uv ON uv.model_path = mv.model_path AND mv.kind = 'movie' AND uv.kind = 'user'
  JOIN U ON U.user_id = uv.id
  ANTI JOIN T ON T.movie_id = mv.id AND T.user_id = uv.id
),
LISTS AS (
  SELECT model_path, user_id, movie_id, row_number() OVER (PARTITION BY model_path, user_id ORDER BY score DESC, movie_id) AS position
  FROM SCORES QUALIFY position <= 10
),
FOUND AS (
  SELECT model_path, user_id, count(*) AS hits, sum(1 / log2(position + 1)) AS gain
  FROM LISTS JOIN L USING (user_id, movie_id) GROUP BY model_path, user_id
)
SELECT m.model_path, count(U.user_id) AS n_users,
       avg(CASE WHEN U.user_id IS NOT NULL THEN coalesce(f.hits, 0) / U.n_liked END) AS recall,
       avg(CASE WHEN U.user_id IS NOT NULL
                THEN coalesce(f.gain, 0) / list_sum(list_transform(range(1, least(10, U.n_liked) + 1), lambda k: 1 / log2(k + 1))) END) AS ndcg
FROM (SELECT DISTINCT model_path FROM V WHERE kind IS NOT NULL) m
LEFT JOIN U ON TRUE
LEFT JOIN FOUND f ON f.model_path = m.model_path AND f.user_id = U.user_id
GROUP BY m.model_path
