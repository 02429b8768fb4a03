SELECT source, max(arrived_at) AS arrived_at, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) - count(DISTINCT line_no) AS n_redelivered,
       min(rated_at) FILTER (WHERE reason IS NULL) AS min_rated_at,
       max(rated_at) FILTER (WHERE reason IS NULL) AS max_rated_at
FROM checked_lines GROUP BY source
