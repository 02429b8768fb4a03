, deviations AS (
  SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM current_ratings
),
known AS (SELECT d.* FROM deviations d JOIN item_stats s USING (item_id) WHERE s.n_ratings > 200),
sizes AS (SELECT item_id, sum(d * d) AS size FROM known GROUP BY item_id HAVING sum(d * d) > 0),
alike AS (
  SELECT x.item_id, y.item_id AS similar_item_id, sum(x.d * y.d) AS product, count(*) AS n_common
  FROM known x JOIN known y ON x.user_id = y.user_id AND x.item_id <> y.item_id
  GROUP BY ALL
),
scored AS (
  SELECT a.item_id, similar_item_id, round(product / sqrt(s.size * t.size), 6) AS similarity, n_common
  FROM alike a JOIN sizes s ON s.item_id = a.item_id JOIN sizes t ON t.item_id = a.similar_item_id
),
ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS position,
         similar_item_id, similarity, n_common
  FROM scored
)
SELECT * FROM ranked WHERE position <= 20
