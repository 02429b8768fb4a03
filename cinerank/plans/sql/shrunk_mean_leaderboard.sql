, totals AS (SELECT count(*) AS rows_, count(DISTINCT item_id) AS items_, avg(rating) AS m FROM clean_ratings),
spread AS (
  SELECT sum((r.rating - s.avg_rating) * (r.rating - s.avg_rating)) / (any_value(rows_) - any_value(items_)) AS w
  FROM clean_ratings r JOIN item_stats s USING (item_id), totals
),
estimate AS (
  SELECT (sum(n_ratings * (avg_rating - m) * (avg_rating - m)) - (any_value(items_) - 1) * any_value(w))
         / (any_value(rows_) - sum(n_ratings * n_ratings) / any_value(rows_)) AS b
  FROM item_stats, totals, spread
),
shrunk AS (
  SELECT s.*, CASE WHEN b > 0 THEN (n_ratings * avg_rating + w / b * m) / (n_ratings + w / b) ELSE m END AS shrunk_avg
  FROM item_stats s, totals, spread, estimate
),
ranked AS (
  SELECT row_number() OVER (ORDER BY CAST(printf('%.3f', shrunk_avg) AS DOUBLE) DESC, title DESC, item_id) AS position,
         item_id, title, shrunk_avg, avg_rating, n_ratings
  FROM shrunk JOIN titles USING (item_id)
)
SELECT * FROM ranked WHERE position <= 20
