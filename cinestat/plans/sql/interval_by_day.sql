-- Mean rating with a two-standard-error interval per UTC day of rating.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(day(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rate_day, rating FROM valid)
SELECT rate_day, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se,
       avg(rating) - 2 * stddev_samp(rating) / sqrt(count(*)) AS lower,
       avg(rating) + 2 * stddev_samp(rating) / sqrt(count(*)) AS upper
FROM k GROUP BY rate_day
