SELECT 'models/als_r4_i5_l0.01' AS model_path,
       (SELECT CAST(max(len(features)) AS INTEGER) FROM VM) AS rank,
       count(*) AS n_scored,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       CASE WHEN count(*) > 0 THEN
         floor((20000 * count(*) FILTER (WHERE round(prediction) = rating) + count(*)) / (2 * count(*))) / 100.0 END AS accuracy_pct
FROM S
