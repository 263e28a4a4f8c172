WITH valid AS (
  SELECT DISTINCT event_id, movie_id, rating, ts FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
), genre AS (
  SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
), grouped AS (
  SELECT genre, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS rate_year, count(*) AS n, avg(rating) AS mean,
    stddev_samp(rating) / sqrt(count(*)) AS se
  FROM valid JOIN genre USING (movie_id) WHERE genre <> '' GROUP BY ALL
)
SELECT *, mean - 2 * se AS lower, mean + 2 * se AS upper FROM grouped
