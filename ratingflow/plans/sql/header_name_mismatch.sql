WITH first_lines AS (
  SELECT file_name, movie_id AS file_movie_id, arg_min(line, line_no) AS line FROM movie_lines GROUP BY file_name, movie_id
),
headers AS (
  SELECT file_name, file_movie_id,
         TRY_CAST(CASE WHEN regexp_matches(regexp_replace(split_part(line, ':', 1), '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g'), '^[0-9]+$')
                       THEN regexp_replace(split_part(line, ':', 1), '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') END AS INTEGER) AS header_movie_id
  FROM first_lines WHERE contains(line, ':')
)
SELECT file_name, file_movie_id, header_movie_id FROM headers
WHERE header_movie_id IS NULL OR header_movie_id <> file_movie_id
