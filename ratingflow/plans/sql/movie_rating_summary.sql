SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       min(rated_on) AS first_rated_on, max(rated_on) AS last_rated_on
FROM R GROUP BY movie_id
