SELECT file_name, line_no, line FROM movie_lines
WHERE contains(line, ':')
  AND NOT regexp_matches(regexp_replace(split_part(line, ':', 1), '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '^[0-9]+$')
