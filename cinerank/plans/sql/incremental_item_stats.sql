, firsts AS (
  SELECT user_id, item_id, rating, rated_at, min(struct_pack(a := epoch_us(arrived_at), s := source)) AS first_file
  FROM valid_lines GROUP BY user_id, item_id, rating, rated_at
)
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating, max(first_file).s AS last_source
FROM firsts GROUP BY item_id
