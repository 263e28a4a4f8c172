-- Mean rating with a two-standard-error interval per release year, ranked by mean.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(nullif(regexp_extract(m.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year, v.rating
      FROM valid v JOIN movies m USING (movie_id)),
g AS (SELECT release_year, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se
      FROM k WHERE release_year IS NOT NULL GROUP BY release_year)
SELECT release_year, n, mean, se, mean - 2 * se AS lower, mean + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean, release_year) AS INTEGER) AS position
FROM g
