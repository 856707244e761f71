-- Per account, period around the cutoff and hour of day: watches.
SELECT account_id, CASE WHEN watch_ts <= TIMESTAMP '2020-05-15 00:00:00' THEN 'before' ELSE 'after' END AS period,
       CAST(hour(watch_ts) AS INTEGER) AS hour, count(*) AS watches
FROM watch_history GROUP BY 1, 2, 3
