, tu AS (SELECT DISTINCT user_id FROM split_ratings WHERE split = 'train'),
ti AS (SELECT DISTINCT item_id FROM split_ratings WHERE split = 'train'),
held AS (
  SELECT split, user_id IN (SELECT user_id FROM tu) AS ku, item_id IN (SELECT item_id FROM ti) AS ki
  FROM split_ratings WHERE split <> 'train'
)
SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE NOT ku) AS n_unknown_user,
       count(*) FILTER (WHERE NOT ki) AS n_unknown_item, count(*) FILTER (WHERE ku AND ki) AS n_scorable
FROM held GROUP BY split
