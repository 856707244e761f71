-- Loaded subscriptions: the CSV of each account's newest export that has
-- one, columns found by header name, one row per channel id, the record
-- smallest by name then URL (NULLs last) winning.
WITH files AS (
  SELECT f.export_id, f.account_id, f.csv_text,
         row_number() OVER (PARTITION BY f.account_id ORDER BY x.exported_at DESC, f.export_id DESC) AS rn
  FROM subscription_files f LEFT JOIN exports x USING (export_id)
), lines AS (
  SELECT account_id, list_filter(string_split_regex(csv_text, '\r?\n'), lambda x: x <> '') AS ls
  FROM files WHERE rn = 1
), split AS (
  SELECT account_id, ls,
    list_transform(regexp_extract_all(ls[1] || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS header
  FROM lines
), records AS (
  SELECT account_id, header, generate_subscripts(ls, 1) - 2 AS pos, unnest(ls) AS line FROM split
), fields AS (
  SELECT account_id, pos, header,
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS v
  FROM records WHERE pos >= 0
), rows AS (
  SELECT account_id, pos,
    v[list_position(header, 'Channel Id')] AS channel_id,
    v[list_position(header, 'Channel Title')] AS channel_name,
    v[list_position(header, 'Channel Url')] AS channel_url
  FROM fields
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, channel_id
                               ORDER BY channel_name ASC NULLS LAST, channel_url ASC NULLS LAST, pos) AS k
  FROM rows WHERE channel_id IS NOT NULL
)
SELECT account_id, channel_id, channel_name, channel_url FROM ranked WHERE k = 1
