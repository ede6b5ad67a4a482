-- The intermediate tables of the workload, stated in plain SQL over the raw
-- line tables.  Each query file below selects from these.
movie_lines AS (
  SELECT file_name, line_no, line,
         TRY_CAST(regexp_extract(file_name, '^mv_([0-9]+)\.txt$', 1) AS INTEGER) AS movie_id
  FROM movie_file_lines
  WHERE regexp_matches(file_name, '^mv_[0-9]+\.txt$')
),
kept_lines AS (
  SELECT movie_id, file_name, line_no, line,
         string_split(line, ',') AS parts
  FROM movie_lines
  WHERE NOT contains(line, ':')
    AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
R AS (
  SELECT movie_id,
         TRY_CAST(regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS INTEGER) AS user_id,
         TRY_CAST(regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS rating,
         CASE WHEN regexp_matches(regexp_replace(parts[3], '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS DATE) END AS rated_on,
         line_no
  FROM kept_lines
),
block_lines AS (
  SELECT file_name, line_no, line,
         contains(line, ':') AS is_header,
         CASE WHEN contains(line, ':') THEN
              TRY_CAST(regexp_replace(split_part(line, ':', 1), '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') AS INTEGER) END AS header_id
  FROM (SELECT * FROM probe_lines UNION ALL SELECT * FROM qualifying_lines)
  WHERE contains(line, ':') OR regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
filled AS (
  SELECT file_name, line_no, line, is_header,
         last_value(header_id IGNORE NULLS) OVER (
           PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS movie_id
  FROM block_lines
),
FF AS (
  SELECT file_name, line_no, line, CAST(movie_id AS INTEGER) AS movie_id FROM filled WHERE NOT is_header
),
Q AS (
  SELECT movie_id, TRY_CAST(regexp_replace(line, '^\s+|\s+$', '', 'g') AS INTEGER) AS user_id, line_no
  FROM FF WHERE file_name = 'probe.txt'
),
QUAL AS (
  SELECT movie_id, regexp_replace(line, '\r$', '') AS payload, line_no
  FROM FF WHERE file_name = 'qualifying.txt'
),
QP AS (
  SELECT movie_id,
         TRY_CAST(regexp_replace(split_part(payload, ',', 1), '^\s+|\s+$', '', 'g') AS INTEGER) AS user_id,
         CASE WHEN regexp_matches(regexp_replace(split_part(payload, ',', 2), '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(regexp_replace(split_part(payload, ',', 2), '^\s+|\s+$', '', 'g') AS DATE) END AS rated_on,
         line_no
  FROM QUAL
),
FIRST_RATING AS (
  SELECT movie_id, user_id, arg_min(rating, (line_no, rating)) AS rating
  FROM R GROUP BY movie_id, user_id
),
P AS (
  SELECT q.movie_id, q.user_id, f.rating, q.line_no
  FROM Q q JOIN FIRST_RATING f ON q.movie_id = f.movie_id AND q.user_id = f.user_id
),
T AS (
  SELECT * FROM R r
  WHERE NOT EXISTS (SELECT 1 FROM P p WHERE p.movie_id = r.movie_id AND p.user_id = r.user_id)
),
META_FIRST AS (
  SELECT file_path, arg_min(line, line_no) AS line FROM model_metadata_lines GROUP BY file_path
),
META AS (
  SELECT regexp_replace(file_path, '/metadata/part-00000$', '') AS model_path,
         json_extract_string(doc, '$.class') AS class,
         json_extract_string(doc, '$.version') AS version,
         TRY_CAST(json_extract(doc, '$.rank') AS INTEGER) AS rank
  FROM (SELECT file_path, CASE WHEN json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
                               THEN line END AS doc FROM META_FIRST)
),
V AS (
  SELECT f.model_path,
         CASE WHEN suffix(m.class, 'MatrixFactorizationModel') AND f.side = 'data/user' THEN 'movie'
              WHEN suffix(m.class, 'MatrixFactorizationModel') AND f.side = 'data/product' THEN 'user'
              WHEN suffix(m.class, 'ALSModel') AND f.side = 'itemFactors' THEN 'movie'
              WHEN suffix(m.class, 'ALSModel') AND f.side = 'userFactors' THEN 'user' END AS kind,
         CAST(f.id AS INTEGER) AS id,
         f.features
  FROM model_factors f JOIN META m ON f.model_path = m.model_path
  WHERE m.class IS NOT NULL AND m.rank IS NOT NULL
),
VM AS (SELECT * FROM V WHERE kind IS NOT NULL AND model_path = 'models/als_r4_i5_l0.01'),
S AS (
  SELECT p.movie_id, p.user_id, p.line_no, p.rating, list_dot_product(mv.features, uv.features) AS prediction
  FROM P p
  JOIN VM mv ON mv.kind = 'movie' AND mv.id = p.movie_id
  JOIN VM uv ON uv.kind = 'user' AND uv.id = p.user_id
)
