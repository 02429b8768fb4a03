, firsts AS (
  SELECT date_trunc('month', rated_at)::DATE AS month, arg_min(source, struct_pack(a := arrived_at, s := source)) AS source
  FROM valid_lines GROUP BY user_id, item_id, rating, rated_at
)
SELECT month, count(*) AS n_ratings, count(DISTINCT source) AS n_parts_before, 1 AS n_parts_after FROM firsts GROUP BY month
