, known AS (
  SELECT user_id, item_id, rating, rated_at, min(arrived_at) AS known_at
  FROM valid_lines GROUP BY user_id, item_id, rating, rated_at
),
of_user AS (
  SELECT r.user_id, r.item_id, r.rating, r.rated_at, count(p.rating) AS n, avg(p.rating) AS mean
  FROM known r LEFT JOIN known p ON p.user_id = r.user_id AND p.known_at < r.rated_at
  WHERE r.rated_at IS NOT NULL GROUP BY ALL
),
of_item AS (
  SELECT r.item_id, r.rated_at, count(p.rating) AS n, avg(p.rating) AS mean
  FROM (SELECT DISTINCT item_id, rated_at FROM known WHERE rated_at IS NOT NULL) r
  LEFT JOIN known p ON p.item_id = r.item_id AND p.known_at < r.rated_at
  GROUP BY ALL
)
SELECT u.user_id, u.item_id, u.rating, u.rated_at, u.n AS user_n_ratings, u.mean AS user_avg_rating,
       i.n AS item_n_ratings, i.mean AS item_avg_rating
FROM of_user u JOIN of_item i USING (item_id, rated_at)
