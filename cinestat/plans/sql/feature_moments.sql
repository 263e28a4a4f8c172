-- Train mean and sample deviation of each feature over rows with every feature set.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
h AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS e FROM valid),
b AS (SELECT v.*, CAST(1 + len(list_filter(h.e[2:len(h.e) - 1], lambda x: x < v.rating)) AS INTEGER) AS bin FROM valid v, h),
c AS (SELECT *, row_number() OVER (PARTITION BY bin ORDER BY md5('1:' || CAST(event_id AS VARCHAR)), event_id) AS rk,
             count(*) OVER (PARTITION BY bin) AS bn FROM b),
d AS (SELECT *, rk <= ceil(0.1 * bn) AS drawn FROM c),
tu AS (SELECT DISTINCT user_id FROM d WHERE NOT drawn),
tm AS (SELECT DISTINCT movie_id FROM d WHERE NOT drawn),
s AS (SELECT d.*, d.user_id IN (SELECT user_id FROM tu) AS user_known, d.movie_id IN (SELECT movie_id FROM tm) AS movie_known FROM d),
f AS (SELECT *, CASE WHEN drawn AND user_known AND movie_known THEN 'holdout' ELSE 'train' END AS split FROM s),
tr AS (SELECT * FROM f WHERE split = 'train'),
item AS (SELECT movie_id, count(*) AS item_n, avg(rating) AS item_mean, stddev_samp(rating) AS item_sd FROM tr GROUP BY movie_id),
usr AS (SELECT user_id, count(*) AS user_n, avg(rating) AS user_mean, stddev_samp(rating) AS user_sd FROM tr GROUP BY user_id),
gt AS (SELECT m.genres, count(*) AS n, avg(tr.rating) AS gm, stddev_samp(tr.rating) / sqrt(count(*)) AS gse
       FROM tr LEFT JOIN movies m USING (movie_id) GROUP BY m.genres),
tot AS (SELECT count(*) AS all_n FROM tr),
gl AS (SELECT genres, gm, gse FROM gt, tot WHERE genres IS NOT NULL AND n > 0.0025 * all_n),
ft AS (
  SELECT r.event_id, r.split, r.rating,
         item.item_n, usr.user_n, item.item_mean, coalesce(item.item_sd / sqrt(item.item_n), 5.0) AS item_se,
         usr.user_mean, coalesce(usr.user_sd / sqrt(usr.user_n), 5.0) AS user_se,
         CAST(nullif(regexp_extract(m.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
         CAST(year((DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER))) AS INTEGER) AS rate_year, CAST(month((DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER))) AS INTEGER) AS rate_month,
         CAST(day((DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER))) AS INTEGER) AS rate_day,
         CAST(((CAST(floor(r.ts / 86400) AS BIGINT) + 4) % 7 + 7) % 7 + 1 AS INTEGER) AS rate_wday,
         CAST(floor((((r.ts % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS rate_hour,
         coalesce(gl.gm, 5.0) AS genre_mean, coalesce(gl.gse, 5.0) AS genre_se,
         coalesce(usr.user_sd, 5.0) AS user_sd, coalesce(item.item_sd, 5.0) AS item_sd,
         CAST(length(CASE WHEN strpos(m.title, '(') = 0 THEN NULL WHEN length(m.title) > strpos(m.title, '(') + 2 THEN substr(m.title, 1, strpos(m.title, '(') - 1) || '...' ELSE m.title END) - length(replace(CASE WHEN strpos(m.title, '(') = 0 THEN NULL WHEN length(m.title) > strpos(m.title, '(') + 2 THEN substr(m.title, 1, strpos(m.title, '(') - 1) || '...' ELSE m.title END, ' ', '')) AS INTEGER) AS title_words
  FROM f r
  LEFT JOIN movies m ON m.movie_id = r.movie_id
  LEFT JOIN item ON item.movie_id = r.movie_id
  LEFT JOIN usr ON usr.user_id = r.user_id
  LEFT JOIN gl ON gl.genres = m.genres),
ct AS (SELECT * FROM ft WHERE split = 'train' AND item_n IS NOT NULL AND user_n IS NOT NULL AND item_mean IS NOT NULL AND item_se IS NOT NULL AND user_mean IS NOT NULL AND user_se IS NOT NULL AND release_year IS NOT NULL AND rate_year IS NOT NULL AND rate_month IS NOT NULL AND rate_day IS NOT NULL AND rate_wday IS NOT NULL AND rate_hour IS NOT NULL AND genre_mean IS NOT NULL AND genre_se IS NOT NULL AND user_sd IS NOT NULL AND item_sd IS NOT NULL AND title_words IS NOT NULL)
SELECT 'item_n' AS feature, 1 AS position, count(*) AS n, avg(item_n::DOUBLE) AS mean, stddev_samp(item_n::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'user_n' AS feature, 2 AS position, count(*) AS n, avg(user_n::DOUBLE) AS mean, stddev_samp(user_n::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'item_mean' AS feature, 3 AS position, count(*) AS n, avg(item_mean::DOUBLE) AS mean, stddev_samp(item_mean::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'item_se' AS feature, 4 AS position, count(*) AS n, avg(item_se::DOUBLE) AS mean, stddev_samp(item_se::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'user_mean' AS feature, 5 AS position, count(*) AS n, avg(user_mean::DOUBLE) AS mean, stddev_samp(user_mean::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'user_se' AS feature, 6 AS position, count(*) AS n, avg(user_se::DOUBLE) AS mean, stddev_samp(user_se::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'release_year' AS feature, 7 AS position, count(*) AS n, avg(release_year::DOUBLE) AS mean, stddev_samp(release_year::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'rate_year' AS feature, 8 AS position, count(*) AS n, avg(rate_year::DOUBLE) AS mean, stddev_samp(rate_year::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'rate_month' AS feature, 9 AS position, count(*) AS n, avg(rate_month::DOUBLE) AS mean, stddev_samp(rate_month::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'rate_day' AS feature, 10 AS position, count(*) AS n, avg(rate_day::DOUBLE) AS mean, stddev_samp(rate_day::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'rate_wday' AS feature, 11 AS position, count(*) AS n, avg(rate_wday::DOUBLE) AS mean, stddev_samp(rate_wday::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'rate_hour' AS feature, 12 AS position, count(*) AS n, avg(rate_hour::DOUBLE) AS mean, stddev_samp(rate_hour::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'genre_mean' AS feature, 13 AS position, count(*) AS n, avg(genre_mean::DOUBLE) AS mean, stddev_samp(genre_mean::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'genre_se' AS feature, 14 AS position, count(*) AS n, avg(genre_se::DOUBLE) AS mean, stddev_samp(genre_se::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'user_sd' AS feature, 15 AS position, count(*) AS n, avg(user_sd::DOUBLE) AS mean, stddev_samp(user_sd::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'item_sd' AS feature, 16 AS position, count(*) AS n, avg(item_sd::DOUBLE) AS mean, stddev_samp(item_sd::DOUBLE) AS sd FROM ct
UNION ALL
SELECT 'title_words' AS feature, 17 AS position, count(*) AS n, avg(title_words::DOUBLE) AS mean, stddev_samp(title_words::DOUBLE) AS sd FROM ct
