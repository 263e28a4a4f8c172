-- Catalog update lines that cannot be applied, with the first failing check.
WITH src AS (SELECT line_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS x FROM movie_lines),
a AS (SELECT line_id, file_name, line_no, line, x, strpos(x, '::') AS p1 FROM src),
b AS (SELECT *, CASE WHEN p1 = 0 THEN x ELSE substr(x, 1, p1 - 1) END AS f1,
                CASE WHEN p1 = 0 THEN NULL ELSE substr(x, p1 + 2) END AS rest FROM a),
c AS (SELECT *, strpos(rest, '::') AS p2 FROM b),
d AS (SELECT *, CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS f2,
                CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS f3 FROM c),
e AS (SELECT line_id, file_name, line_no, line,
             regexp_replace(x, '^\s+|\s+$', '', 'g') AS whole,
             regexp_replace(f1, '^\s+|\s+$', '', 'g') AS id_text,
             regexp_replace(f2, '^\s+|\s+$', '', 'g') AS title,
             regexp_replace(f3, '^\s+|\s+$', '', 'g') AS genres FROM d),
r AS (SELECT *, CASE WHEN whole = '' THEN 'blank'
                     WHEN NOT regexp_full_match(id_text, '[0-9]+') THEN 'bad_id'
                     WHEN title = '' THEN 'no_title' END AS reason FROM e)
SELECT line_id, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
