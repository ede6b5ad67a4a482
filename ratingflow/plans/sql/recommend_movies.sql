SELECT user_id, CAST(position AS INTEGER) AS position, movie_id, prediction
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS position
  FROM (
    SELECT u.id AS user_id, m.id AS movie_id, list_dot_product(m.features, u.features) AS prediction
    FROM VM u JOIN VM m ON u.kind = 'user' AND m.kind = 'movie'
    WHERE NOT EXISTS (SELECT 1 FROM R WHERE R.movie_id = m.id AND R.user_id = u.id)
  )
)
WHERE position <= 10
