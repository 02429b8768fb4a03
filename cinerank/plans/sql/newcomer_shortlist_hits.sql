, listed AS (SELECT DISTINCT item_id FROM leaderboard_order WHERE position <= 50),
users AS (SELECT DISTINCT user_id FROM new_ratings),
rated AS (SELECT user_id, item_id, rating, item_id IN (SELECT item_id FROM listed) AS hit
          FROM new_ratings WHERE rating IS NOT NULL),
agg AS (
  SELECT user_id, count(DISTINCT item_id) AS n_rated,
         count(DISTINCT item_id) FILTER (WHERE hit) AS n_on_shortlist,
         avg(rating) FILTER (WHERE hit) AS avg_shortlist_rating
  FROM rated GROUP BY user_id
)
SELECT u.user_id, coalesce(a.n_rated, 0) AS n_rated, coalesce(a.n_on_shortlist, 0) AS n_on_shortlist,
       a.avg_shortlist_rating
FROM users u LEFT JOIN agg a USING (user_id)
