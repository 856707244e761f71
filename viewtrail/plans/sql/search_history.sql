-- Loaded search history: search elements that are not 'Watched' ads and
-- pass every rule, one row per (account_id, search_url, search_ts), newest
-- export then earliest position winning.
WITH elements AS (
  SELECT s.export_id, s.account_id, s.pos, s.record, x.exported_at
  FROM search_records s LEFT JOIN exports x USING (export_id)
  WHERE json_valid(s.record) AND json_type(s.record) = 'OBJECT'
), fields AS (
  SELECT *,
    json_extract_string(record, '$.title') AS raw_title,
    json_extract_string(record, '$.titleUrl') AS raw_url,
    json_extract_string(record, '$.time') AS raw_time
  FROM elements
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
          AND CAST(substr(raw_time, 12, 2) AS INT) < 24
          AND CAST(substr(raw_time, 18, 2) AS INT) < 60
         THEN TRY_CAST(replace(left(raw_time, length(raw_time) - 1), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM fields
  WHERE NOT coalesce(starts_with(raw_title, 'Watched'), false)
), valid AS (
  SELECT account_id, export_id, pos, exported_at,
    nullif(substr(raw_title, 14), '') AS search_query,
    ts AS search_ts,
    nullif(raw_url, '') AS search_url
  FROM timed
  WHERE ts IS NOT NULL AND starts_with(raw_title, 'Searched for ')
    AND nullif(substr(raw_title, 14), '') IS NOT NULL AND nullif(raw_url, '') IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, search_url, search_ts
                               ORDER BY exported_at DESC NULLS LAST, export_id DESC, pos) AS rn
  FROM valid
)
SELECT account_id, search_query, search_ts, search_url FROM ranked WHERE rn = 1
