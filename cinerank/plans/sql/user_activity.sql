SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       bool_and(rating = floor(rating)) AS whole_stars_only
FROM clean_ratings GROUP BY user_id
