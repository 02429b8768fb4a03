SELECT user_id, item_id, rating, rated_at, split FROM split_ratings
