-- Export lines failing to parse, with the first failing check.
WITH t AS (
  SELECT line_id, file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM rating_lines),
p AS (SELECT *, string_split(s, '::') AS f FROM t),
r AS (
  SELECT *,
         CASE WHEN s = '' THEN 'blank'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')) THEN 'bad_id'
              WHEN NOT (regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
                        AND TRY_CAST(f[3] AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) THEN 'bad_rating'
              WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'bad_timestamp'
         END AS reason
  FROM p)
SELECT line_id, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
