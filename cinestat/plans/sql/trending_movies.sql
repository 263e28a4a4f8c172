WITH valid AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating, CAST(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS DATE) AS rated
    FROM ratings_log
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts > 0
      AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
), weeks AS (
    SELECT CAST(rated + CAST(later AS INTEGER) AS DATE) AS day, movie_id, count(DISTINCT user_id) AS users, avg(rating) AS mean
    FROM valid, range(7) AS r(later)
    GROUP BY ALL
), ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY users DESC, movie_id) AS INTEGER) AS rank, movie_id, users, mean
    FROM weeks
)
SELECT day, rank, movie_id, users, mean FROM ranked WHERE rank <= 10
