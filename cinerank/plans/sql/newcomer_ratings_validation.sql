, latest AS (SELECT user_id, item_id, max(entered_at) AS latest_at FROM new_ratings GROUP BY user_id, item_id),
known AS (SELECT DISTINCT item_id FROM titles),
flagged AS (
  SELECT n.user_id, n.item_id, n.rating, n.entered_at,
         CASE
           WHEN n.rating IS NULL THEN 'null_rating'
           WHEN NOT (n.rating >= 0.5 AND n.rating <= 5 AND n.rating * 2 = floor(n.rating * 2)) THEN 'off_scale'
           WHEN n.item_id NOT IN (SELECT item_id FROM known) THEN 'unknown_item'
           WHEN n.entered_at < l.latest_at THEN 'superseded'
         END AS reason
  FROM new_ratings n JOIN latest l USING (user_id, item_id)
)
SELECT user_id, item_id, rating, entered_at,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM flagged
