WITH per_file AS (
  SELECT file_name, movie_id, count(*) AS n_lines,
         count(*) FILTER (WHERE contains(line, ':')) AS n_colon,
         count(*) FILTER (WHERE NOT contains(line, ':') AND regexp_replace(line, '^\s+|\s+$', '', 'g') = '') AS n_blank,
         count(*) FILTER (WHERE suffix(line, chr(13))) AS n_cr
  FROM movie_lines GROUP BY file_name, movie_id
),
kept AS (
  SELECT k.file_name, k.line, len(k.parts) AS n_fields, r.rated_on
  FROM kept_lines k JOIN R r ON r.movie_id = k.movie_id AND r.line_no = k.line_no
),
kept_counts AS (
  SELECT file_name, count(*) AS n_kept, count(*) FILTER (WHERE rated_on IS NULL) AS n_null_dates,
         count(*) FILTER (WHERE n_fields > 3) AS n_extra_fields
  FROM kept GROUP BY file_name
),
repeats AS (
  SELECT file_name, sum(c - 1) AS n_repeat_lines FROM (
    SELECT file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt, count(*) AS c FROM kept GROUP BY 1, 2
  ) GROUP BY file_name
)
SELECT f.file_name, f.movie_id, f.n_lines, f.n_colon, f.n_blank,
       coalesce(k.n_kept, 0) AS n_kept, coalesce(k.n_null_dates, 0) AS n_null_dates,
       coalesce(k.n_extra_fields, 0) AS n_extra_fields, f.n_cr,
       CAST(coalesce(r.n_repeat_lines, 0) AS BIGINT) AS n_repeat_lines
FROM per_file f LEFT JOIN kept_counts k ON f.file_name = k.file_name LEFT JOIN repeats r ON f.file_name = r.file_name
