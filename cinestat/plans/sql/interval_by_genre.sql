-- Genre strings with at least 0.25 % of ratings, ranked by mean, with intervals.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
g AS (SELECT m.genres, count(*) AS n, avg(v.rating) AS mean, stddev_samp(v.rating) / sqrt(count(*)) AS se
      FROM valid v LEFT JOIN movies m USING (movie_id) GROUP BY m.genres),
t AS (SELECT sum(n) AS all_n FROM g),
f AS (SELECT genres, n, mean, se FROM g, t WHERE genres IS NOT NULL AND n >= 0.0025 * all_n)
SELECT genres, n, mean, se, mean - 2 * se AS lower, mean + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean, genres) AS INTEGER) AS position
FROM f
