, u AS (SELECT DISTINCT user_id FROM clean_ratings), i AS (SELECT DISTINCT item_id FROM clean_ratings),
flags AS (
  SELECT r.request_id, r.user_id, r.item_id,
         r.user_id NOT IN (SELECT user_id FROM u) AS nu, r.item_id NOT IN (SELECT item_id FROM i) AS ni
  FROM score_requests r
)
SELECT request_id, user_id, item_id,
       CASE WHEN nu AND ni THEN 'unknown_both' WHEN nu THEN 'unknown_user' ELSE 'unknown_item' END AS reason
FROM flags WHERE nu OR ni
