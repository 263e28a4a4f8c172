-- Latest valid rating per user and movie, with the number of valid events.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, movie_id) AS versions FROM valid)
SELECT user_id, movie_id, rating, ts, event_id, versions FROM o WHERE rn = 1
