-- Distinct titles of rated movies, with distinct movies and ratings per title.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT m.title, count(DISTINCT v.movie_id) AS movies, count(*) AS n
FROM valid v JOIN movies m USING (movie_id)
WHERE m.title IS NOT NULL GROUP BY m.title
