SELECT count(*) AS n_scored,
       (SELECT avg(rating) FROM T) AS mean_rating,
       sqrt(avg((rating - (SELECT avg(rating) FROM T)) * (rating - (SELECT avg(rating) FROM T)))) AS rmse
FROM P
