WITH keyed AS (
    SELECT movie_id, title, genres,
           CASE WHEN regexp_matches(title, '\([0-9]{4}\)')
                THEN lower(trim(regexp_replace(title, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))
           END AS key
    FROM movies
), succeeded AS (
    SELECT *, CASE WHEN key IS NULL THEN movie_id ELSE min(movie_id) OVER (PARTITION BY key) END AS successor
    FROM keyed
), valid AS (
    SELECT DISTINCT event_id, movie_id, rating
    FROM ratings_log
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
), stats AS (
    SELECT successor, count(DISTINCT s.movie_id) AS merged, count(v.event_id) AS n, avg(v.rating) AS mean
    FROM succeeded s LEFT JOIN valid v ON v.movie_id = s.movie_id
    GROUP BY successor
)
SELECT s.movie_id, s.title, s.genres, t.merged, t.n, t.mean
FROM succeeded s JOIN stats t ON s.movie_id = t.successor
