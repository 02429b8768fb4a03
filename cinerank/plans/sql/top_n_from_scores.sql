, supported AS (SELECT DISTINCT s.item_id FROM item_stats s JOIN titles t USING (item_id) WHERE s.n_ratings > 200),
best AS (
  SELECT model, user_id, item_id, max(prediction) AS prediction FROM model_scores
  WHERE prediction IS NOT NULL AND NOT isnan(prediction) AND item_id IN (SELECT item_id FROM supported)
  GROUP BY model, user_id, item_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY prediction DESC, item_id ASC) AS position FROM best
)
SELECT r.model, r.user_id, CAST(r.position AS BIGINT) AS position, r.item_id, t.title, r.prediction
FROM ranked r JOIN titles t ON t.item_id = r.item_id WHERE r.position <= 20
