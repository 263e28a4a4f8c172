-- Every catalog movie with release year, rating count, mean and interval.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se
      FROM valid GROUP BY movie_id)
SELECT m.movie_id, m.title, m.genres,
       CAST(nullif(regexp_extract(m.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
       coalesce(s.n, 0) AS n, s.mean, s.se, s.mean - 2 * s.se AS lower, s.mean + 2 * s.se AS upper
FROM movies m LEFT JOIN s USING (movie_id)
