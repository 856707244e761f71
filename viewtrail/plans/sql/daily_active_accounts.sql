-- Per calendar day: accounts with a watch, watches, summed length.
SELECT CAST(watch_ts AS DATE) AS watch_day, count(DISTINCT account_id) AS active_accounts,
       count(*) AS watches, CAST(sum(coalesce(length_s, 0)) AS BIGINT) AS watch_seconds
FROM watch_history GROUP BY CAST(watch_ts AS DATE)
