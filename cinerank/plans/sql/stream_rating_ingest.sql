SELECT user_id, item_id, rating, rated_at FROM clean_ratings
