SELECT movie_id, payload, line_no FROM QUAL
