-- Catalog lines split on the first two '::' into three raw fields.
WITH src AS (SELECT line_id, file_name, line_no, line, line AS x FROM movie_lines),
a AS (SELECT line_id, file_name, line_no, line, x, strpos(x, '::') AS p1 FROM src),
b AS (SELECT *, CASE WHEN p1 = 0 THEN x ELSE substr(x, 1, p1 - 1) END AS f1,
                CASE WHEN p1 = 0 THEN NULL ELSE substr(x, p1 + 2) END AS rest FROM a),
c AS (SELECT *, strpos(rest, '::') AS p2 FROM b),
d AS (SELECT *, CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS f2,
                CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS f3 FROM c)
SELECT line_id, f1, f2, f3,
       CASE WHEN regexp_full_match(regexp_replace(f1, '^\s+|\s+$', '', 'g'), '[0-9]+')
            THEN CAST(regexp_replace(f1, '^\s+|\s+$', '', 'g') AS BIGINT) END AS movie_id
FROM d
