-- Per column of the train feature table: min, quartiles, mean, max, NULL count.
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
tt AS (SELECT * FROM ft WHERE split = 'train')
SELECT 'rating' AS "column", min(rating)::DOUBLE AS min, quantile_cont(rating, 0.25)::DOUBLE AS q1, quantile_cont(rating, 0.5)::DOUBLE AS median,
       quantile_cont(rating, 0.75)::DOUBLE AS q3, avg(rating)::DOUBLE AS mean, max(rating)::DOUBLE AS max, count(*) FILTER (WHERE rating IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'item_n' AS "column", min(item_n)::DOUBLE AS min, quantile_cont(item_n, 0.25)::DOUBLE AS q1, quantile_cont(item_n, 0.5)::DOUBLE AS median,
       quantile_cont(item_n, 0.75)::DOUBLE AS q3, avg(item_n)::DOUBLE AS mean, max(item_n)::DOUBLE AS max, count(*) FILTER (WHERE item_n IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'user_n' AS "column", min(user_n)::DOUBLE AS min, quantile_cont(user_n, 0.25)::DOUBLE AS q1, quantile_cont(user_n, 0.5)::DOUBLE AS median,
       quantile_cont(user_n, 0.75)::DOUBLE AS q3, avg(user_n)::DOUBLE AS mean, max(user_n)::DOUBLE AS max, count(*) FILTER (WHERE user_n IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'item_mean' AS "column", min(item_mean)::DOUBLE AS min, quantile_cont(item_mean, 0.25)::DOUBLE AS q1, quantile_cont(item_mean, 0.5)::DOUBLE AS median,
       quantile_cont(item_mean, 0.75)::DOUBLE AS q3, avg(item_mean)::DOUBLE AS mean, max(item_mean)::DOUBLE AS max, count(*) FILTER (WHERE item_mean IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'item_se' AS "column", min(item_se)::DOUBLE AS min, quantile_cont(item_se, 0.25)::DOUBLE AS q1, quantile_cont(item_se, 0.5)::DOUBLE AS median,
       quantile_cont(item_se, 0.75)::DOUBLE AS q3, avg(item_se)::DOUBLE AS mean, max(item_se)::DOUBLE AS max, count(*) FILTER (WHERE item_se IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'user_mean' AS "column", min(user_mean)::DOUBLE AS min, quantile_cont(user_mean, 0.25)::DOUBLE AS q1, quantile_cont(user_mean, 0.5)::DOUBLE AS median,
       quantile_cont(user_mean, 0.75)::DOUBLE AS q3, avg(user_mean)::DOUBLE AS mean, max(user_mean)::DOUBLE AS max, count(*) FILTER (WHERE user_mean IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'user_se' AS "column", min(user_se)::DOUBLE AS min, quantile_cont(user_se, 0.25)::DOUBLE AS q1, quantile_cont(user_se, 0.5)::DOUBLE AS median,
       quantile_cont(user_se, 0.75)::DOUBLE AS q3, avg(user_se)::DOUBLE AS mean, max(user_se)::DOUBLE AS max, count(*) FILTER (WHERE user_se IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'release_year' AS "column", min(release_year)::DOUBLE AS min, quantile_cont(release_year, 0.25)::DOUBLE AS q1, quantile_cont(release_year, 0.5)::DOUBLE AS median,
       quantile_cont(release_year, 0.75)::DOUBLE AS q3, avg(release_year)::DOUBLE AS mean, max(release_year)::DOUBLE AS max, count(*) FILTER (WHERE release_year IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'rate_year' AS "column", min(rate_year)::DOUBLE AS min, quantile_cont(rate_year, 0.25)::DOUBLE AS q1, quantile_cont(rate_year, 0.5)::DOUBLE AS median,
       quantile_cont(rate_year, 0.75)::DOUBLE AS q3, avg(rate_year)::DOUBLE AS mean, max(rate_year)::DOUBLE AS max, count(*) FILTER (WHERE rate_year IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'rate_month' AS "column", min(rate_month)::DOUBLE AS min, quantile_cont(rate_month, 0.25)::DOUBLE AS q1, quantile_cont(rate_month, 0.5)::DOUBLE AS median,
       quantile_cont(rate_month, 0.75)::DOUBLE AS q3, avg(rate_month)::DOUBLE AS mean, max(rate_month)::DOUBLE AS max, count(*) FILTER (WHERE rate_month IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'rate_day' AS "column", min(rate_day)::DOUBLE AS min, quantile_cont(rate_day, 0.25)::DOUBLE AS q1, quantile_cont(rate_day, 0.5)::DOUBLE AS median,
       quantile_cont(rate_day, 0.75)::DOUBLE AS q3, avg(rate_day)::DOUBLE AS mean, max(rate_day)::DOUBLE AS max, count(*) FILTER (WHERE rate_day IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'rate_wday' AS "column", min(rate_wday)::DOUBLE AS min, quantile_cont(rate_wday, 0.25)::DOUBLE AS q1, quantile_cont(rate_wday, 0.5)::DOUBLE AS median,
       quantile_cont(rate_wday, 0.75)::DOUBLE AS q3, avg(rate_wday)::DOUBLE AS mean, max(rate_wday)::DOUBLE AS max, count(*) FILTER (WHERE rate_wday IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'rate_hour' AS "column", min(rate_hour)::DOUBLE AS min, quantile_cont(rate_hour, 0.25)::DOUBLE AS q1, quantile_cont(rate_hour, 0.5)::DOUBLE AS median,
       quantile_cont(rate_hour, 0.75)::DOUBLE AS q3, avg(rate_hour)::DOUBLE AS mean, max(rate_hour)::DOUBLE AS max, count(*) FILTER (WHERE rate_hour IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'genre_mean' AS "column", min(genre_mean)::DOUBLE AS min, quantile_cont(genre_mean, 0.25)::DOUBLE AS q1, quantile_cont(genre_mean, 0.5)::DOUBLE AS median,
       quantile_cont(genre_mean, 0.75)::DOUBLE AS q3, avg(genre_mean)::DOUBLE AS mean, max(genre_mean)::DOUBLE AS max, count(*) FILTER (WHERE genre_mean IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'genre_se' AS "column", min(genre_se)::DOUBLE AS min, quantile_cont(genre_se, 0.25)::DOUBLE AS q1, quantile_cont(genre_se, 0.5)::DOUBLE AS median,
       quantile_cont(genre_se, 0.75)::DOUBLE AS q3, avg(genre_se)::DOUBLE AS mean, max(genre_se)::DOUBLE AS max, count(*) FILTER (WHERE genre_se IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'user_sd' AS "column", min(user_sd)::DOUBLE AS min, quantile_cont(user_sd, 0.25)::DOUBLE AS q1, quantile_cont(user_sd, 0.5)::DOUBLE AS median,
       quantile_cont(user_sd, 0.75)::DOUBLE AS q3, avg(user_sd)::DOUBLE AS mean, max(user_sd)::DOUBLE AS max, count(*) FILTER (WHERE user_sd IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'item_sd' AS "column", min(item_sd)::DOUBLE AS min, quantile_cont(item_sd, 0.25)::DOUBLE AS q1, quantile_cont(item_sd, 0.5)::DOUBLE AS median,
       quantile_cont(item_sd, 0.75)::DOUBLE AS q3, avg(item_sd)::DOUBLE AS mean, max(item_sd)::DOUBLE AS max, count(*) FILTER (WHERE item_sd IS NULL) AS nulls FROM tt
UNION ALL
SELECT 'title_words' AS "column", min(title_words)::DOUBLE AS min, quantile_cont(title_words, 0.25)::DOUBLE AS q1, quantile_cont(title_words, 0.5)::DOUBLE AS median,
       quantile_cont(title_words, 0.75)::DOUBLE AS q3, avg(title_words)::DOUBLE AS mean, max(title_words)::DOUBLE AS max, count(*) FILTER (WHERE title_words IS NULL) AS nulls FROM tt
