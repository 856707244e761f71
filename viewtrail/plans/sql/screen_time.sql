-- Seconds watched per account and day; a later watch ends the one before it.
WITH m AS (SELECT account_id, watch_ts, greatest(coalesce(max(length_s), 0), 0) AS length_s
           FROM watch_history GROUP BY ALL),
     n AS (SELECT *, lead(watch_ts) OVER (PARTITION BY account_id ORDER BY watch_ts) AS next_ts FROM m)
SELECT account_id, CAST(watch_ts AS DATE) AS watch_day,
       sum(CASE WHEN next_ts IS NULL THEN length_s
                ELSE least(length_s, date_diff('microsecond', watch_ts, next_ts) / 1e6) END) AS seconds_watched
FROM n GROUP BY ALL
