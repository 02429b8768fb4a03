SELECT s.item_id, t.title, s.n_ratings, s.avg_rating FROM item_stats s JOIN titles t USING (item_id)
