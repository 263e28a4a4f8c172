-- Drawn holdout candidates with whether their user and movie occur among undrawn rows.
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
f AS (SELECT *, CASE WHEN drawn AND user_known AND movie_known THEN 'holdout' ELSE 'train' END AS split FROM s)
SELECT event_id, user_known, movie_known, user_known AND movie_known AS kept FROM f WHERE drawn
