-- Per export after an account's first: valid watch keys added, removed,
-- and added with a time at or before the previous export.
WITH elements AS (
  SELECT w.export_id, w.account_id, w.pos, w.record, x.exported_at
  FROM watch_records w LEFT JOIN exports x USING (export_id)
  WHERE json_valid(w.record) AND json_type(w.record) = 'OBJECT'
), fields AS (
  SELECT *,
    json_extract_string(record, '$.title') AS raw_title,
    json_extract_string(record, '$.titleUrl') AS raw_url,
    json_extract_string(record, '$.time') AS raw_time,
    json_extract_string(record, '$.subtitles[0].name') AS ch_name,
    json_extract_string(record, '$.subtitles[0].url') AS ch_url
  FROM elements
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
          AND CAST(substr(raw_time, 12, 2) AS INT) < 24
          AND CAST(substr(raw_time, 18, 2) AS INT) < 60
         THEN TRY_CAST(replace(left(raw_time, length(raw_time) - 1), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM fields
), valid AS (
  SELECT account_id, export_id, pos, exported_at,
    nullif(CASE WHEN starts_with(raw_title, 'Watched ') THEN substr(raw_title, 9) ELSE raw_title END, '') AS title,
    nullif(raw_url, '') AS video_url,
    nullif(ch_name, '') AS channel_name,
    nullif(ch_url, '') AS channel_url,
    ts AS watch_ts
  FROM timed
  WHERE ts IS NOT NULL AND nullif(raw_url, '') IS NOT NULL
)

, keys AS (SELECT DISTINCT export_id, video_url, watch_ts FROM valid)
, pairs AS (
  SELECT account_id, export_id, exported_at,
         lag(export_id) OVER (PARTITION BY account_id ORDER BY exported_at, export_id) AS previous_export_id,
         lag(exported_at) OVER (PARTITION BY account_id ORDER BY exported_at, export_id) AS previous_exported_at
  FROM exports)
SELECT p.account_id, p.export_id, p.previous_export_id,
  (SELECT count(*) FROM keys k WHERE k.export_id = p.export_id AND NOT EXISTS (
     SELECT 1 FROM keys q WHERE q.export_id = p.previous_export_id AND q.video_url = k.video_url AND q.watch_ts = k.watch_ts)) AS added,
  (SELECT count(*) FROM keys k WHERE k.export_id = p.previous_export_id AND NOT EXISTS (
     SELECT 1 FROM keys q WHERE q.export_id = p.export_id AND q.video_url = k.video_url AND q.watch_ts = k.watch_ts)) AS removed,
  (SELECT count(*) FROM keys k WHERE k.export_id = p.export_id AND k.watch_ts <= p.previous_exported_at AND NOT EXISTS (
     SELECT 1 FROM keys q WHERE q.export_id = p.previous_export_id AND q.video_url = k.video_url AND q.watch_ts = k.watch_ts)) AS late
FROM pairs p WHERE p.previous_export_id IS NOT NULL
