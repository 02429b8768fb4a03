SELECT item_id, n_ratings, avg_rating FROM item_stats WHERE n_ratings > 200
