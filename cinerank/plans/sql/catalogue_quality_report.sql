, lines AS (
  SELECT value, p, len(p) AS n, trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS id_key,
         coalesce(p[2], '') AS title, p[3] AS genres
  FROM catalogue_parts
),
flags AS (
  SELECT TRY_CAST(id_key AS INTEGER) AS item_id, value,
    [CASE WHEN count(*) OVER (PARTITION BY value) > 1 THEN 'duplicate_line' END,
     CASE WHEN min(value) OVER (PARTITION BY id_key) <> max(value) OVER (PARTITION BY id_key) THEN 'duplicate_id' END,
     CASE WHEN trim(title, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'empty_title' END,
     CASE WHEN n > 3 THEN 'title_has_separator' END,
     CASE WHEN n = 2 OR genres = '(no genres listed)' THEN 'no_genres' END,
     CASE WHEN regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$') OR regexp_matches(title, '^[ \t\r\n]|[ \t\r\n]$')
          THEN 'untrimmed' END] AS issues
  FROM lines
)
SELECT item_id, value, issue FROM (SELECT item_id, value, unnest(issues) AS issue FROM flags) WHERE issue IS NOT NULL
