SELECT file_name, line_no, line, movie_id FROM FF
