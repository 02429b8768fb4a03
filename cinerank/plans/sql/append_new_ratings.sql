SELECT CAST(user_id AS BIGINT) AS user_id, CAST(item_id AS BIGINT) AS item_id, rating, rated_at, 'lines' AS origin
FROM clean_ratings
UNION ALL
SELECT user_id, item_id, rating, entered_at AS rated_at, 'new' AS origin FROM new_ratings WHERE rating IS NOT NULL
