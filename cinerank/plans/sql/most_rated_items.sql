, ranked AS (
  SELECT s.item_id, t.title, s.n_ratings, s.avg_rating,
         row_number() OVER (ORDER BY s.n_ratings DESC, s.avg_rating DESC, s.item_id ASC, t.title ASC) AS position
  FROM item_stats s JOIN titles t USING (item_id)
)
SELECT CAST(position AS BIGINT) AS position, item_id, title, n_ratings, avg_rating
FROM ranked WHERE position <= 50 ORDER BY position
