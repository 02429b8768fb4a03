SELECT user_id, item_id, rating, rated_at, n_versions FROM current_ratings
