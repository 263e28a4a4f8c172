-- Per-user and per-movie statistics over valid log ratings and parsed export lines together.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
t AS (SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM rating_lines),
p AS (SELECT *, string_split(s, '::') AS f FROM t),
g AS (SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating FROM p
      WHERE s <> '' AND len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
        AND TRY_CAST(f[3] AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
        AND regexp_full_match(f[4], '[0-9]{1,10}')),
a AS (SELECT user_id, movie_id, rating FROM valid UNION ALL SELECT user_id, movie_id, rating FROM g),
k AS (SELECT 'user' AS kind, user_id AS id, rating FROM a UNION ALL SELECT 'movie', movie_id, rating FROM a)
SELECT kind, id, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS sd,
       sum(rating) AS total, sum(rating * rating) AS total_sq
FROM k GROUP BY kind, id
