-- UTC calendar parts of each valid rating's epoch seconds.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
d AS (SELECT event_id, ts, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day FROM valid)
SELECT event_id,
       CAST(year(day) AS INTEGER) AS rate_year,
       CAST(month(day) AS INTEGER) AS rate_month,
       CAST(day(day) AS INTEGER) AS rate_day,
       CAST(((CAST(floor(ts / 86400) AS BIGINT) + 4) % 7 + 7) % 7 + 1 AS INTEGER) AS rate_wday,
       CAST(floor((((ts % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS rate_hour
FROM d
