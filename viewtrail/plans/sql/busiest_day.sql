-- Per account, the day with the most watches, earliest on ties.
SELECT account_id, CAST(day AS VARCHAR) AS watch_day FROM (
  SELECT account_id, CAST(watch_ts AS DATE) AS day,
         row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, CAST(watch_ts AS DATE)) AS rk
  FROM watch_history GROUP BY account_id, CAST(watch_ts AS DATE))
WHERE rk = 1
