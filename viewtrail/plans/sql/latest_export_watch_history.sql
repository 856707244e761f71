-- Watch history as each account's newest export shows it: the loaded-table
-- rules applied to the elements of that export only.
WITH elements AS (
  SELECT w.export_id, w.account_id, w.pos, w.record, x.exported_at
  FROM watch_records w LEFT JOIN exports x USING (export_id)
  WHERE w.export_id IN (SELECT arg_max(export_id, (exported_at, export_id)) FROM exports GROUP BY account_id)
    AND json_valid(w.record) AND json_type(w.record) = 'OBJECT'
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, video_url, watch_ts
                               ORDER BY exported_at DESC NULLS LAST, export_id DESC, pos) AS rn
  FROM valid
)
SELECT r.account_id, r.title, r.video_url, r.channel_name, r.channel_url, r.watch_ts,
       CAST(l.length_s AS BIGINT) AS length_s
FROM ranked r
LEFT JOIN (SELECT video_url, max(length_s) AS length_s FROM video_lengths GROUP BY video_url) l
  USING (video_url)
WHERE r.rn = 1
