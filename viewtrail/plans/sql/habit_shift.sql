-- Per account and period around the cutoff: volumes, active days, averages.
WITH w AS (
  SELECT account_id, CASE WHEN watch_ts <= TIMESTAMP '2020-05-15 00:00:00' THEN 'before' ELSE 'after' END AS period,
         count(*) AS watches, count(DISTINCT CAST(watch_ts AS DATE)) AS watch_days,
         sum(coalesce(length_s, 0)) AS watch_seconds
  FROM watch_history GROUP BY 1, 2
), s AS (
  SELECT account_id, CASE WHEN search_ts <= TIMESTAMP '2020-05-15 00:00:00' THEN 'before' ELSE 'after' END AS period,
         count(*) AS searches, count(DISTINCT CAST(search_ts AS DATE)) AS search_days
  FROM search_history GROUP BY 1, 2
)
SELECT coalesce(w.account_id, s.account_id) AS account_id, coalesce(w.period, s.period) AS period,
       coalesce(w.watches, 0) AS watches, coalesce(w.watch_days, 0) AS watch_days,
       CAST(w.watches AS DOUBLE) / w.watch_days AS watches_per_day,
       coalesce(s.searches, 0) AS searches, coalesce(s.search_days, 0) AS search_days,
       CAST(s.searches AS DOUBLE) / s.search_days AS searches_per_day,
       CAST(coalesce(w.watch_seconds, 0) AS BIGINT) AS watch_seconds
FROM w FULL JOIN s ON w.account_id = s.account_id AND w.period = s.period
