-- Channel ids added and removed between consecutive subscription files of
-- an account (files ordered by their export's time, then export id).
WITH files AS (
  SELECT f.export_id, f.account_id, f.csv_text, x.exported_at
  FROM subscription_files f LEFT JOIN exports x USING (export_id)
), lines AS (
  SELECT export_id, list_filter(string_split_regex(csv_text, '\r?\n'), lambda x: x <> '') AS ls FROM files
), split AS (
  SELECT export_id, ls,
    list_transform(regexp_extract_all(ls[1] || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS header
  FROM lines
), records AS (
  SELECT export_id, header, generate_subscripts(ls, 1) AS i, unnest(ls) AS line FROM split
), ids AS (
  SELECT DISTINCT export_id,
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
      [list_position(header, 'Channel Id')] AS channel_id
  FROM records WHERE i > 1
), pairs AS (
  SELECT account_id, export_id,
         lag(export_id) OVER (PARTITION BY account_id ORDER BY exported_at, export_id) AS previous_export_id
  FROM files
)
SELECT p.account_id, p.export_id, p.previous_export_id, c.channel_id, 'added' AS change
FROM pairs p JOIN ids c ON c.export_id = p.export_id
WHERE p.previous_export_id IS NOT NULL AND c.channel_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids o WHERE o.export_id = p.previous_export_id AND o.channel_id = c.channel_id)
UNION ALL
SELECT p.account_id, p.export_id, p.previous_export_id, o.channel_id, 'removed'
FROM pairs p JOIN ids o ON o.export_id = p.previous_export_id
WHERE p.previous_export_id IS NOT NULL AND o.channel_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids c WHERE c.export_id = p.export_id AND c.channel_id = o.channel_id)
