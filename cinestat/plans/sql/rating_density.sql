-- Gaussian kernel density of valid ratings on 512 points from min - 3h to max + 3h.
WITH valid AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, ts, logged_at
  FROM ratings_log
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
v AS (SELECT round_even(rating * 2, 0) / 2 AS x FROM valid),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT n, lo, hi,
             0.9 * CASE WHEN least(sd, iqr / 1.34) = 0 THEN sd ELSE least(sd, iqr / 1.34) END * pow(n, -0.2) AS bw
      FROM s),
hist AS (SELECT x, count(*) AS c FROM v GROUP BY x),
g AS (SELECT CAST(i + 1 AS INTEGER) AS point,
             (lo - 3 * bw) + i * (((hi + 3 * bw) - (lo - 3 * bw)) / 511) AS gx, bw, n
      FROM b, range(512) r(i))
SELECT point, gx AS x,
       sum(hist.c * exp(-0.5 * pow((gx - hist.x) / bw, 2))) / (n * bw * sqrt(2 * pi())) AS density,
       bw AS bandwidth
FROM g, hist GROUP BY point, gx, bw, n
