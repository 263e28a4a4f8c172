-- Mean rating with a two-standard-error interval per title length in words, over ratings.
WITH valid AS (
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
FROM g
