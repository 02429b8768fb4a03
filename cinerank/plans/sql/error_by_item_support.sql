, joined AS (
  SELECT s.model, s.prediction - c.rating AS diff, st.n_ratings
  FROM model_scores s JOIN current_ratings c ON s.user_id = c.user_id AND s.item_id = c.item_id
  LEFT JOIN item_stats st ON st.item_id = s.item_id
  WHERE s.prediction IS NOT NULL AND NOT isnan(s.prediction)
)
SELECT model,
       CASE WHEN n_ratings <= 10 THEN '1-10' WHEN n_ratings <= 50 THEN '11-50' WHEN n_ratings <= 200 THEN '51-200'
            WHEN n_ratings <= 500 THEN '201-500' ELSE '>500' END AS support_band,
       sqrt(avg(diff * diff)) AS rmse, count(*) AS n_pairs
FROM joined GROUP BY 1, 2
