SELECT movie_id, count(*) AS n_scored, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM S GROUP BY movie_id
