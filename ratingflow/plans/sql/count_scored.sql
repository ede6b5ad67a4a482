SELECT count(*) AS n_scored FROM S
