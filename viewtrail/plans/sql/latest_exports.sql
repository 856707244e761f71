-- Per account, its newest export and its number of exports.
SELECT account_id, arg_max(export_id, (exported_at, export_id)) AS export_id,
       max(exported_at) AS exported_at, count(*) AS export_count
FROM exports GROUP BY account_id
