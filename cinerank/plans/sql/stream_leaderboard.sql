SELECT CAST(position AS BIGINT) AS position, item_id, title, avg_rating, n_ratings
FROM leaderboard_order WHERE position <= 20 ORDER BY position
