SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, count(DISTINCT item_id) AS n_items
FROM clean_ratings GROUP BY user_id
