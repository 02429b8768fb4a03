, latest AS (SELECT max(rated_at) AS latest FROM clean_ratings),
weights AS (
  SELECT item_id, sum(pow(0.5, age / 30)) AS recent, sum(pow(0.5, age / 365)) AS usual
  FROM (SELECT item_id, (epoch_us(latest) - epoch_us(rated_at)) / 86400e6 AS age FROM clean_ratings, latest WHERE rated_at IS NOT NULL)
  GROUP BY item_id
),
ranked AS (
  SELECT row_number() OVER (ORDER BY round(recent / usual, 6) DESC, item_id) AS position, item_id,
         round(recent / usual, 6) AS trend, recent, usual
  FROM weights JOIN item_stats USING (item_id) WHERE n_ratings > 500
)
SELECT * FROM ranked WHERE position <= 20
