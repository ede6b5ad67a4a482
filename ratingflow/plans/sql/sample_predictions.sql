SELECT movie_id, user_id, line_no, rating, prediction,
       '(' || movie_id || ', ' || user_id || '), (' || CAST(rating AS VARCHAR) || ', ' || CAST(prediction AS VARCHAR) || ')' AS shown
FROM S ORDER BY movie_id, user_id, line_no LIMIT 25
