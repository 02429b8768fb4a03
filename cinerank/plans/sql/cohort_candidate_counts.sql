, supported AS (
  SELECT DISTINCT s.item_id FROM item_stats s JOIN titles t USING (item_id) WHERE s.n_ratings > 200
),
seen AS (SELECT DISTINCT user_id, item_id FROM new_ratings)
SELECT user_id, count(*) AS n_seen,
       (SELECT count(*) FROM supported) - count(*) FILTER (WHERE item_id IN (SELECT item_id FROM supported)) AS n_candidates
FROM seen GROUP BY user_id
