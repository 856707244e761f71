-- Per account, the five days with the most summed video length.
SELECT account_id, CAST(day AS VARCHAR) AS watch_day, watch_seconds FROM (
  SELECT account_id, CAST(watch_ts AS DATE) AS day,
         CAST(sum(coalesce(length_s, 0)) AS BIGINT) AS watch_seconds,
         row_number() OVER (PARTITION BY account_id
                            ORDER BY sum(coalesce(length_s, 0)) DESC, CAST(watch_ts AS DATE)) AS rk
  FROM watch_history GROUP BY account_id, CAST(watch_ts AS DATE))
WHERE rk <= 5
