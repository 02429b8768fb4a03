, profile AS (
  SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
         count(DISTINCT (user_id, item_id)) AS n_pairs, avg(rating) AS mean_rating,
         min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
  FROM clean_ratings
)
SELECT n_ratings, n_users, n_items, n_pairs, n_pairs / (n_users::DOUBLE * n_items) AS density,
       mean_rating, first_rated_at, last_rated_at,
       (SELECT count(DISTINCT item_id) FROM titles) AS n_catalogue_items
FROM profile
