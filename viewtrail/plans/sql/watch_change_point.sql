-- Per account, the split day of the zero-filled daily series minimising
-- the two parts' summed squared deviations (each part at least 7 days).
WITH d AS (SELECT account_id, CAST(watch_ts AS DATE) AS day, count(*) AS n FROM watch_history GROUP BY 1, 2),
     span AS (SELECT account_id, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1),
     days AS (SELECT account_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
     s AS (SELECT days.account_id, days.day, CAST(coalesce(d.n, 0) AS DOUBLE) AS n
           FROM days LEFT JOIN d USING (account_id, day)),
     c AS (SELECT a.account_id, a.day AS change_day,
                  (SELECT avg(n) FROM s b WHERE b.account_id = a.account_id AND b.day < a.day) AS mean_before,
                  (SELECT avg(n) FROM s b WHERE b.account_id = a.account_id AND b.day >= a.day) AS mean_after,
                  (SELECT coalesce(sum(n * n) - sum(n) * sum(n) / count(*), 0) FROM s b
                     WHERE b.account_id = a.account_id AND b.day < a.day)
                + (SELECT coalesce(sum(n * n) - sum(n) * sum(n) / count(*), 0) FROM s b
                     WHERE b.account_id = a.account_id AND b.day >= a.day) AS cost,
                  (SELECT count(*) FROM s b WHERE b.account_id = a.account_id AND b.day < a.day) AS nb,
                  (SELECT count(*) FROM s b WHERE b.account_id = a.account_id AND b.day >= a.day) AS na
           FROM s a)
SELECT account_id, change_day, mean_before, mean_after FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY round(cost, 6), change_day) AS rk
  FROM c WHERE nb >= 7 AND na >= 7)
WHERE rk = 1
