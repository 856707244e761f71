-- Sessions of watches separated by gaps over thirty minutes.
WITH o AS (
  SELECT *, lag(watch_ts) OVER (PARTITION BY account_id ORDER BY watch_ts, video_url) AS prev_ts
  FROM watch_history
), f AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR watch_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM o
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY watch_ts, video_url
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT account_id, min(watch_ts) AS session_start, max(watch_ts) AS session_end, count(*) AS watches,
       count(DISTINCT video_url) AS distinct_videos, CAST(sum(coalesce(length_s, 0)) AS BIGINT) AS watch_seconds
FROM s GROUP BY account_id, sid
