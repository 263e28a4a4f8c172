-- Title cut at its first bracket, and the spaces in it.
WITH s AS (
  SELECT movie_id,
         CASE WHEN strpos(title, '(') = 0 THEN NULL
              WHEN length(title) > strpos(title, '(') + 2 THEN substr(title, 1, strpos(title, '(') - 1) || '...'
              ELSE title END AS short_title
  FROM movies)
SELECT movie_id, short_title,
       CAST(length(short_title) - length(replace(short_title, ' ', '')) AS INTEGER) AS title_words
FROM s
