WITH D AS (
  SELECT movie_id, user_id, arg_min(rating, (line_no, rating)) AS rating FROM R GROUP BY movie_id, user_id
),
SUMS AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
         count(*) * sum(a.rating * b.rating) - sum(a.rating) * sum(b.rating) AS together,
         count(*) * sum(a.rating * a.rating) - sum(a.rating) * sum(a.rating) AS spread_a,
         count(*) * sum(b.rating * b.rating) - sum(b.rating) * sum(b.rating) AS spread_b
  FROM D a JOIN D b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY a.movie_id, b.movie_id
)
SELECT movie_a, movie_b, n_common,
       CASE WHEN spread_a > 0 AND spread_b > 0 THEN round(together / sqrt(spread_a) / sqrt(spread_b), 6) END AS correlation
FROM SUMS
