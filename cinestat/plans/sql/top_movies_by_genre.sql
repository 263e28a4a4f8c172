-- The 10 best catalogued movies of each genre string with at least 50 ratings, by the mean
-- shrunken towards the mean of all valid ratings with weight 50 (ties: more ratings, smaller id).
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM valid GROUP BY movie_id),
g AS (SELECT sum(total) / sum(n) AS mu FROM pm),
c AS (
  SELECT m.genres, pm.movie_id, m.title, pm.n, pm.total / pm.n AS mean,
         (pm.total + 50.0 * g.mu) / (pm.n + 50.0) AS shrunken_mean
  FROM pm JOIN movies m USING (movie_id), g
  WHERE pm.n >= 50 AND m.genres IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY genres ORDER BY shrunken_mean DESC, n DESC, movie_id) AS rank FROM c)
SELECT genres, CAST(rank AS INTEGER) AS rank, movie_id, title, n, mean, shrunken_mean FROM r WHERE rank <= 10
