, usable AS (SELECT * FROM model_scores WHERE prediction IS NOT NULL AND NOT isnan(prediction)),
joined AS (
  SELECT u.model, u.prediction, c.rating
  FROM usable u LEFT JOIN current_ratings c ON u.user_id = c.user_id AND u.item_id = c.item_id
),
per_model AS (
  SELECT model, sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse, count(rating) AS n_pairs,
         count(*) FILTER (WHERE rating IS NULL) AS n_unmatched
  FROM joined GROUP BY model
)
SELECT m.model, p.rmse, coalesce(p.n_pairs, 0) AS n_pairs, coalesce(p.n_unmatched, 0) AS n_unmatched
FROM (SELECT DISTINCT model FROM model_scores) m LEFT JOIN per_model p USING (model)
