SELECT (SELECT count(*) FROM R) AS n_ratings,
       (SELECT count(*) FROM Q) AS n_probe_lines,
       (SELECT count(*) FROM P) AS n_labelled,
       (SELECT count(*) FROM Q) - (SELECT count(*) FROM P) AS n_unlabelled,
       (SELECT count(*) FROM T) AS n_training,
       (SELECT count(*) FROM R) - (SELECT count(*) FROM T) AS n_removed,
       (SELECT count(DISTINCT movie_id) FROM P) AS n_probed_movies
