SELECT file_name, line_no, line FROM movie_file_lines WHERE NOT contains(line, ':')
