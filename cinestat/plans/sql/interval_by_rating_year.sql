-- Mean rating with a two-standard-error interval per UTC rating year, without 1995.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rate_year, rating FROM valid),
g AS (SELECT rate_year, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se
      FROM k WHERE rate_year <> 1995 GROUP BY rate_year)
SELECT rate_year, n, mean, se, mean - 2 * se AS lower, mean + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY rate_year) AS INTEGER) AS position
FROM g
