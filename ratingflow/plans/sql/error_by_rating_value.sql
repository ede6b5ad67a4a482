SELECT rating, count(*) AS n_scored,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       floor((20000 * count(*) FILTER (WHERE round(prediction) = rating) + count(*)) / (2 * count(*))) / 100.0 AS accuracy_pct
FROM S GROUP BY rating
