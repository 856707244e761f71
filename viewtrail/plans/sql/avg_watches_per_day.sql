-- Per account, watches per day with a watch.
SELECT account_id, CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(watch_ts AS DATE)) AS avg_per_day
FROM watch_history GROUP BY account_id
