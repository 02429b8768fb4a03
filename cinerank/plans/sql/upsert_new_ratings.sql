, latest AS (SELECT user_id, item_id, max(entered_at) AS latest_at FROM new_ratings GROUP BY user_id, item_id),
known AS (SELECT DISTINCT item_id FROM titles),
accepted AS (
  SELECT n.user_id, n.item_id, n.rating, n.entered_at AS rated_at
  FROM new_ratings n
  WHERE n.rating IS NOT NULL AND n.rating >= 0.5 AND n.rating <= 5 AND n.rating * 2 = floor(n.rating * 2)
    AND n.item_id IN (SELECT item_id FROM known)
),
both_sets AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, CAST(item_id AS BIGINT) AS item_id, rating, rated_at, 0 AS is_new
  FROM current_ratings
  UNION ALL
  SELECT user_id, item_id, rating, rated_at, 1 AS is_new FROM accepted
),
merged AS (
  SELECT user_id, item_id,
         arg_max(struct_pack(rating := rating, rated_at := rated_at, is_new := is_new),
                 struct_pack(t := rated_at IS NOT NULL, r := rated_at, n := is_new, v := rating)) AS w,
         min(is_new) AS min_new
  FROM both_sets GROUP BY user_id, item_id
)
SELECT user_id, item_id, w.rating AS rating, w.rated_at AS rated_at,
       CASE WHEN w.is_new = 1 THEN 'new' ELSE 'lines' END AS source_kind,
       (w.is_new = 1 AND min_new = 0) AS changed
FROM merged
