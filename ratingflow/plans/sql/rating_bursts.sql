SELECT d.movie_id, d.day,
       count(*) FILTER (r.rated_on > d.day - 7) AS n_week,
       count(*) FILTER (r.rated_on <= d.day - 7) AS n_before,
       count(*) FILTER (r.rated_on > d.day - 7) / (nullif(count(*) FILTER (r.rated_on <= d.day - 7), 0) / 4) AS factor,
       avg(r.rating) FILTER (r.rated_on > d.day - 7) AS mean_week,
       avg(r.rating) FILTER (r.rated_on <= d.day - 7) AS mean_before
FROM (SELECT DISTINCT movie_id, rated_on AS day FROM R WHERE rated_on IS NOT NULL) d
JOIN R r ON r.movie_id = d.movie_id AND r.rated_on BETWEEN d.day - 34 AND d.day
GROUP BY d.movie_id, d.day
