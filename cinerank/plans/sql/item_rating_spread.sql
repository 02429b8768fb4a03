SELECT item_id, count(*) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       stddev_samp(rating) AS stddev, avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS top_share
FROM clean_ratings GROUP BY item_id
