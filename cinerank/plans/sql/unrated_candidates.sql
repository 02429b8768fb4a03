, users AS (SELECT DISTINCT user_id FROM new_ratings),
items AS (SELECT DISTINCT item_id FROM titles)
SELECT u.user_id, i.item_id FROM users u CROSS JOIN items i
WHERE NOT EXISTS (SELECT 1 FROM new_ratings n WHERE n.user_id = u.user_id AND n.item_id = i.item_id)
