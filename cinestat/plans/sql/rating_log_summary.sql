-- Per numeric column of the rating log: min, quartiles (linear interpolation), mean, max, NULL count.
SELECT * FROM (
  SELECT 'user_id' AS "column", min(user_id)::DOUBLE AS min, quantile_cont(user_id, 0.25)::DOUBLE AS q1,
         quantile_cont(user_id, 0.5)::DOUBLE AS median, quantile_cont(user_id, 0.75)::DOUBLE AS q3,
         avg(user_id)::DOUBLE AS mean, max(user_id)::DOUBLE AS max, count(*) FILTER (WHERE user_id IS NULL) AS nulls
  FROM ratings_log
  UNION ALL
  SELECT 'movie_id', min(movie_id)::DOUBLE, quantile_cont(movie_id, 0.25)::DOUBLE, quantile_cont(movie_id, 0.5)::DOUBLE,
         quantile_cont(movie_id, 0.75)::DOUBLE, avg(movie_id)::DOUBLE, max(movie_id)::DOUBLE,
         count(*) FILTER (WHERE movie_id IS NULL) FROM ratings_log
  UNION ALL
  SELECT 'rating', min(rating), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5), quantile_cont(rating, 0.75),
         avg(rating), max(rating), count(*) FILTER (WHERE rating IS NULL) FROM ratings_log
  UNION ALL
  SELECT 'ts', min(ts)::DOUBLE, quantile_cont(ts, 0.25)::DOUBLE, quantile_cont(ts, 0.5)::DOUBLE,
         quantile_cont(ts, 0.75)::DOUBLE, avg(ts)::DOUBLE, max(ts)::DOUBLE, count(*) FILTER (WHERE ts IS NULL)
  FROM ratings_log)
