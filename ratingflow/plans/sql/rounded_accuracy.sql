SELECT CASE WHEN count(*) > 0 THEN
         floor((20000 * count(*) FILTER (WHERE round(prediction) = rating) + count(*)) / (2 * count(*))) / 100.0 END AS accuracy_pct
FROM S
