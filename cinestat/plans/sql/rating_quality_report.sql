-- Record counts per quality check of the rating log.
WITH e AS (
  SELECT event_id, count(*) AS copies, any_value(user_id) AS user_id, any_value(movie_id) AS movie_id,
         any_value(rating) AS rating, any_value(ts) AS ts, any_value(logged_at) AS logged_at
  FROM ratings_log GROUP BY event_id),
f AS (
  SELECT e.*, m.movie_id IS NOT NULL AS known
  FROM e LEFT JOIN (SELECT movie_id FROM movies) m ON e.movie_id = m.movie_id),
a AS (
  SELECT sum(copies) AS records, sum(copies) - count(*) AS repeated_delivery,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user,
         count(*) FILTER (WHERE movie_id IS NULL) AS null_movie,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS off_scale,
         count(*) FILTER (WHERE movie_id IS NOT NULL AND NOT known) AS unknown_movie,
         count(*) FILTER (WHERE ts = 0) AS zero_ts,
         count(*) FILTER (WHERE epoch_us(logged_at) > (ts + 3600) * 1000000) AS late,
         count(*) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
                          AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS valid
  FROM f)
SELECT * FROM (UNPIVOT a ON records, repeated_delivery, null_user, null_movie, null_rating, null_ts,
               off_scale, unknown_movie, zero_ts, late, valid INTO NAME "check" VALUE rows)
