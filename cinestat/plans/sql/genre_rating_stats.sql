-- Mean and standard error per genre string, 5 for strings at or below 0.25 % of ratings.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
g AS (
  SELECT m.genres, count(*) AS n, avg(v.rating) AS mean, stddev_samp(v.rating) / sqrt(count(*)) AS se
  FROM valid v LEFT JOIN movies m USING (movie_id)
  GROUP BY m.genres),
t AS (SELECT sum(n) AS all_n FROM g)
SELECT genres, n, n > 0.0025 * all_n AS frequent,
       CASE WHEN n > 0.0025 * all_n THEN mean ELSE 5.0 END AS mean,
       CASE WHEN n > 0.0025 * all_n THEN coalesce(se, 5.0) ELSE 5.0 END AS se
FROM g, t WHERE genres IS NOT NULL
