, genre_rows AS (
  SELECT DISTINCT item_id, title, genre FROM (
    SELECT TRY_CAST(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) AS item_id, p[2] AS title,
           unnest(string_split(trim(p[3], ' ' || chr(9) || chr(13) || chr(10)), '|')) AS genre
    FROM catalogue_parts WHERE len(p) >= 3
  ) WHERE item_id IS NOT NULL AND genre <> '' AND genre <> '(no genres listed)'
),
ranked AS (
  SELECT g.genre, s.item_id, g.title, s.avg_rating, s.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY CAST(printf('%.3f', s.avg_rating) AS DOUBLE) DESC,
                            g.title DESC, s.item_id ASC) AS position
  FROM item_stats s JOIN genre_rows g USING (item_id) WHERE s.n_ratings > 500
)
SELECT genre, CAST(position AS BIGINT) AS position, item_id, title, avg_rating, n_ratings
FROM ranked WHERE position <= 10
