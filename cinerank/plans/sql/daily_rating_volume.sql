SELECT CAST(to_timestamp(floor(epoch(rated_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM clean_ratings WHERE rated_at IS NOT NULL GROUP BY 1
