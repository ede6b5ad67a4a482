WITH counts AS (SELECT user_id, count(*) AS n FROM T GROUP BY user_id),
banded AS (
  SELECT s.rating, s.prediction,
         CASE WHEN coalesce(c.n, 0) = 0 THEN '0'
              WHEN coalesce(c.n, 0) <= 5 THEN '1-5'
              WHEN coalesce(c.n, 0) <= 20 THEN '6-20'
              WHEN coalesce(c.n, 0) <= 100 THEN '21-100'
              ELSE '101+' END AS activity
  FROM S s LEFT JOIN counts c ON s.user_id = c.user_id
)
SELECT activity, count(*) AS n_scored,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       floor((20000 * count(*) FILTER (WHERE round(prediction) = rating) + count(*)) / (2 * count(*))) / 100.0 AS accuracy_pct
FROM banded GROUP BY activity
