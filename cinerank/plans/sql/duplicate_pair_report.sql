, pairs AS (
  SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
         min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
  FROM clean_ratings GROUP BY user_id, item_id HAVING count(*) >= 2
),
at_latest AS (
  SELECT r.user_id, r.item_id, min(r.rating) AS lo, max(r.rating) AS hi
  FROM clean_ratings r JOIN pairs p ON r.user_id = p.user_id AND r.item_id = p.item_id AND r.rated_at = p.last_rated_at
  GROUP BY r.user_id, r.item_id
)
SELECT p.user_id, p.item_id, p.n_rows, p.n_distinct_ratings, p.first_rated_at, p.last_rated_at,
       CASE WHEN l.lo = l.hi THEN l.hi END AS latest_rating
FROM pairs p LEFT JOIN at_latest l USING (user_id, item_id)
