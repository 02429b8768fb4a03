, monthly AS (
  SELECT r.item_id,
         date_trunc('month', CAST(to_timestamp(floor(epoch(r.rated_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)) AS month,
         count(*) AS n_ratings, avg(r.rating) AS avg_rating
  FROM clean_ratings r JOIN item_stats s USING (item_id)
  WHERE s.n_ratings > 500 AND r.rated_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT item_id, CAST(month AS DATE) AS month, n_ratings, avg_rating,
       CAST(sum(n_ratings) OVER (PARTITION BY item_id ORDER BY month) AS BIGINT) AS cum_ratings
FROM monthly
