SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM clean_ratings WHERE item_id NOT IN (SELECT item_id FROM titles) GROUP BY item_id
