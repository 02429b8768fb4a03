SELECT s.model, s.user_id, sqrt(avg((s.prediction - c.rating) * (s.prediction - c.rating))) AS rmse,
       avg(s.prediction - c.rating) AS mean_error, count(*) AS n_pairs
FROM model_scores s JOIN current_ratings c ON s.user_id = c.user_id AND s.item_id = c.item_id
WHERE s.prediction IS NOT NULL AND NOT isnan(s.prediction)
GROUP BY s.model, s.user_id
