-- Shared definitions: the rating-line rules, clean ratings, titles and item statistics.
raw_split AS (
  SELECT source, line_no, value, arrived_at,
         string_split(trim(value, ' ' || chr(9) || chr(13) || chr(10)), '::') AS p
  FROM rating_lines
),
raw_fields AS (
  SELECT source, line_no, value, arrived_at, len(p) AS n,
         p[1] AS f1, p[2] AS f2, p[3] AS f3, CASE WHEN len(p) >= 4 THEN p[4] END AS f4
  FROM raw_split
),
typed_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[0-9]+') AND length(ltrim(f1, '0')) <= 10
              AND TRY_CAST(ltrim(f1, '0') AS BIGINT) BETWEEN 1 AND 2147483647
         THEN CAST(ltrim(f1, '0') AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(f2, '[0-9]+') AND length(ltrim(f2, '0')) <= 10
              AND TRY_CAST(ltrim(f2, '0') AS BIGINT) BETWEEN 1 AND 2147483647
         THEN CAST(ltrim(f2, '0') AS INTEGER) END AS item_id,
    CASE WHEN regexp_full_match(f3, '[0-9]*\.?[0-9]*') AND regexp_matches(f3, '[0-9]')
         THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(f4, '[0-9]+') AND length(ltrim(f4, '0')) <= 12
         THEN to_timestamp(CAST(coalesce(nullif(ltrim(f4, '0'), ''), '0') AS BIGINT)) END AS ts
  FROM raw_fields
),
checked_lines AS (
  SELECT source, line_no, value, arrived_at, user_id, item_id, rating,
         CASE WHEN n >= 4 THEN ts END AS rated_at,
         CASE
           WHEN n = 1 AND f1 = '' THEN 'blank'
           WHEN n < 3 THEN 'too_few_fields'
           WHEN user_id IS NULL THEN 'bad_user'
           WHEN item_id IS NULL THEN 'bad_item'
           WHEN rating IS NULL THEN 'bad_rating'
           WHEN NOT (rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)) THEN 'off_scale'
           WHEN n >= 4 AND NOT regexp_full_match(f4, '[0-9]+') THEN 'bad_time'
           WHEN n >= 4 AND (ts IS NULL OR ts > arrived_at) THEN 'future_time'
         END AS reason
  FROM typed_lines
),
valid_lines AS (SELECT * FROM checked_lines WHERE reason IS NULL),
clean_ratings AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM valid_lines),
catalogue_parts AS (SELECT value, string_split(value, '::') AS p FROM catalogue_lines),
titles AS (
  SELECT CAST(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) AS item_id, p[2] AS title
  FROM catalogue_parts
),
item_stats AS (
  SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM clean_ratings GROUP BY item_id
),
rating_versions AS (
  SELECT user_id, item_id, rating, rated_at,
         max(struct_pack(a := epoch_us(arrived_at), s := source, l := line_no)) AS last_line
  FROM valid_lines GROUP BY user_id, item_id, rating, rated_at
),
current_ratings AS (
  SELECT user_id, item_id,
         arg_max(rating, struct_pack(t := rated_at IS NOT NULL, r := rated_at, l := last_line, v := rating)) AS rating,
         arg_max(rated_at, struct_pack(t := rated_at IS NOT NULL, r := rated_at, l := last_line, v := rating)) AS rated_at,
         count(*) AS n_versions
  FROM rating_versions GROUP BY user_id, item_id
),
leaderboard_order AS (
  SELECT s.item_id, t.title, s.avg_rating, s.n_ratings,
         row_number() OVER (ORDER BY CAST(printf('%.3f', s.avg_rating) AS DOUBLE) DESC,
                                     t.title DESC, s.item_id ASC) AS position
  FROM item_stats s JOIN titles t USING (item_id)
  WHERE s.n_ratings > 500
)
,
-- The seeded per-row draw: first 32 bits of md5('seed:user:item:2*rating:seconds') / 2^32.
split_ratings AS (
  SELECT user_id, item_id, rating, rated_at,
         CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
  FROM (
    SELECT *, CAST(('0x' || substr(md5(concat_ws(':', 0, user_id, item_id, CAST(rating * 2 AS INTEGER),
                 coalesce(CAST(epoch(rated_at) AS BIGINT), -1))), 1, 8)) AS BIGINT) / 4294967296.0 AS u
    FROM clean_ratings
  )
)
