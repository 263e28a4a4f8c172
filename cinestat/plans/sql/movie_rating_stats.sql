-- Per movie: count, mean, sample deviation and standard error; 5 for one rating.
WITH valid AS (
  SELECT DISTINCT event_id, movie_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE movie_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT movie_id, count(*) AS n, avg(rating) AS mean,
       coalesce(stddev_samp(rating), 5.0) AS sd,
       coalesce(stddev_samp(rating) / sqrt(count(*)), 5.0) AS se
FROM valid GROUP BY movie_id
