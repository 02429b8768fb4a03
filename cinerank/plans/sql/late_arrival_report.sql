, lags AS (
  SELECT CAST(floor((epoch_us(arrived_at) - epoch_us(rated_at)) / 86400e6) AS BIGINT) AS lag_days
  FROM valid_lines WHERE rated_at IS NOT NULL
)
SELECT lag_days, count(*) AS n_lines, count(*) / sum(count(*)) OVER () AS share
FROM lags GROUP BY lag_days
