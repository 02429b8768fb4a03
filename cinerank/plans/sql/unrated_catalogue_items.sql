SELECT item_id, min(title) AS title FROM titles
WHERE item_id NOT IN (SELECT item_id FROM clean_ratings) GROUP BY item_id
