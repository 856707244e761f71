-- Per account and ISO weekday: watches, active days, average.
SELECT account_id, CAST(isodow(watch_ts) AS INTEGER) AS weekday, count(*) AS watches,
       count(DISTINCT CAST(watch_ts AS DATE)) AS active_days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(watch_ts AS DATE)) AS avg_per_active_day
FROM watch_history GROUP BY 1, 2
