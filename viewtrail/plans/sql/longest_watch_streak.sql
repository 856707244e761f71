-- Per account, the longest run of consecutive days with a watch.
WITH d AS (SELECT DISTINCT account_id, CAST(watch_ts AS DATE) AS day FROM watch_history),
     g AS (SELECT account_id, day, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS grp FROM d),
     r AS (SELECT account_id, count(*) AS streak_days, min(day) AS streak_start, max(day) AS streak_end
           FROM g GROUP BY account_id, grp)
SELECT account_id, streak_days, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY streak_days DESC, streak_start) AS rk FROM r)
WHERE rk = 1
