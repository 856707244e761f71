-- Within each history file, element texts occurring at least twice.
SELECT 'watch_records' AS table_name, export_id, account_id, min(pos) AS first_pos, count(*) AS occurrences
FROM watch_records GROUP BY export_id, account_id, record HAVING count(*) >= 2
UNION ALL
SELECT 'search_records', export_id, account_id, min(pos), count(*)
FROM search_records GROUP BY export_id, account_id, record HAVING count(*) >= 2
