-- Per user and single genre ('|'-separated, trimmed, no empty pieces or no-genre marker, each once
-- per movie): count and mean of the user's ratings, the user's overall count and mean, and the difference.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
r AS (SELECT v.user_id, v.rating, m.genres FROM valid v LEFT JOIN movies m USING (movie_id)),
u AS (SELECT user_id, count(*) AS user_n, avg(rating) AS user_mean FROM r GROUP BY user_id),
e AS (
  SELECT user_id, rating,
         unnest(list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda x: trim(x)),
                                          lambda x: x <> '' AND x <> '(no genres listed)'))) AS genre
  FROM r)
SELECT e.user_id, e.genre, count(*) AS n, avg(e.rating) AS mean, u.user_n, u.user_mean,
       avg(e.rating) - u.user_mean AS affinity
FROM e JOIN u USING (user_id)
GROUP BY e.user_id, e.genre, u.user_n, u.user_mean
