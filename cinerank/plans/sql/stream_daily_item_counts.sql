, on_time AS (
  SELECT DISTINCT user_id, item_id, rating, rated_at FROM valid_lines
  WHERE rated_at IS NOT NULL AND epoch(arrived_at) - epoch(rated_at) <= 180 * 86400
)
SELECT item_id, CAST(to_timestamp(floor(epoch(rated_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM on_time GROUP BY 1, 2
