WITH dated AS (
  SELECT q.movie_id, q.user_id, arg_min(r.rated_on, r.line_no) AS rated_on
  FROM Q q JOIN R r ON q.movie_id = r.movie_id AND q.user_id = r.user_id
  GROUP BY q.movie_id, q.user_id, q.line_no
),
last AS (SELECT user_id, max(rated_on) AS last_on FROM T WHERE rated_on IS NOT NULL GROUP BY user_id),
joined AS (SELECT d.rated_on, l.last_on FROM dated d LEFT JOIN last l ON d.user_id = l.user_id),
counts AS (
  SELECT count(*) AS n_labelled,
         count(*) FILTER (WHERE rated_on IS NOT NULL AND last_on IS NOT NULL) AS n_dated,
         count(*) FILTER (WHERE rated_on IS NOT NULL AND last_on IS NOT NULL AND rated_on > last_on) AS n_after
  FROM joined
)
SELECT n_labelled, n_dated, n_after,
       CASE WHEN n_dated > 0 THEN floor((20000 * n_after + n_dated) / (2 * n_dated)) / 100.0 END AS pct_after
FROM counts
