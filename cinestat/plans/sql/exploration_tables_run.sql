-- Every exploratory interval table as one long table: dimension, value as text, statistics, position.
SELECT 'release_year' AS dimension, CAST(release_year AS VARCHAR) AS value, n, mean, se, lower, upper, position FROM (WITH valid AS (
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
FROM g)
UNION ALL
SELECT 'rate_year' AS dimension, CAST(rate_year AS VARCHAR) AS value, n, mean, se, lower, upper, position FROM (WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rate_year, rating FROM valid),
g AS (SELECT rate_year, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se
      FROM k WHERE rate_year <> 1995 GROUP BY rate_year)
SELECT rate_year, n, mean, se, mean - 2 * se AS lower, mean + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY rate_year) AS INTEGER) AS position
FROM g)
UNION ALL
SELECT 'rate_month' AS dimension, CAST(rate_month AS VARCHAR) AS value, n, mean, se, lower, upper, CAST(row_number() OVER (ORDER BY mean, rate_month) AS INTEGER) AS position FROM (WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rate_month, rating FROM valid)
SELECT rate_month, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se,
       avg(rating) - 2 * stddev_samp(rating) / sqrt(count(*)) AS lower,
       avg(rating) + 2 * stddev_samp(rating) / sqrt(count(*)) AS upper
FROM k GROUP BY rate_month)
UNION ALL
SELECT 'rate_day' AS dimension, CAST(rate_day AS VARCHAR) AS value, n, mean, se, lower, upper, CAST(row_number() OVER (ORDER BY mean, rate_day) AS INTEGER) AS position FROM (WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(day(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rate_day, rating FROM valid)
SELECT rate_day, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se,
       avg(rating) - 2 * stddev_samp(rating) / sqrt(count(*)) AS lower,
       avg(rating) + 2 * stddev_samp(rating) / sqrt(count(*)) AS upper
FROM k GROUP BY rate_day)
UNION ALL
SELECT 'rate_wday' AS dimension, CAST(rate_wday AS VARCHAR) AS value, n, mean, se, lower, upper, CAST(row_number() OVER (ORDER BY mean, rate_wday) AS INTEGER) AS position FROM (WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(((CAST(floor(ts / 86400) AS BIGINT) + 4) % 7 + 7) % 7 + 1 AS INTEGER) AS rate_wday, rating FROM valid)
SELECT rate_wday, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se,
       avg(rating) - 2 * stddev_samp(rating) / sqrt(count(*)) AS lower,
       avg(rating) + 2 * stddev_samp(rating) / sqrt(count(*)) AS upper
FROM k GROUP BY rate_wday)
UNION ALL
SELECT 'rate_hour' AS dimension, CAST(rate_hour AS VARCHAR) AS value, n, mean, se, lower, upper, CAST(row_number() OVER (ORDER BY mean, rate_hour) AS INTEGER) AS position FROM (WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
k AS (SELECT CAST(floor((((ts % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS rate_hour, rating FROM valid)
SELECT rate_hour, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se,
       avg(rating) - 2 * stddev_samp(rating) / sqrt(count(*)) AS lower,
       avg(rating) + 2 * stddev_samp(rating) / sqrt(count(*)) AS upper
FROM k GROUP BY rate_hour)
UNION ALL
SELECT 'genres' AS dimension, CAST(genres AS VARCHAR) AS value, n, mean, se, lower, upper, position FROM (WITH valid AS (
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
FROM f)
UNION ALL
SELECT 'title_words' AS dimension, CAST(title_words AS VARCHAR) AS value, n, mean, se, lower, upper, position FROM (WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
s AS (SELECT v.rating,
             CASE WHEN strpos(m.title, '(') = 0 THEN NULL
                  WHEN length(m.title) > strpos(m.title, '(') + 2 THEN substr(m.title, 1, strpos(m.title, '(') - 1) || '...'
                  ELSE m.title END AS short_title
      FROM valid v JOIN movies m USING (movie_id)),
k AS (SELECT CAST(length(short_title) - length(replace(short_title, ' ', '')) AS INTEGER) AS title_words, rating
      FROM s WHERE short_title IS NOT NULL),
g AS (SELECT title_words, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) / sqrt(count(*)) AS se
      FROM k GROUP BY title_words)
SELECT title_words, n, mean, se, mean - 2 * se AS lower, mean + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean, title_words) AS INTEGER) AS position
FROM g)
