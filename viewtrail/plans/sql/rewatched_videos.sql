-- Per account, videos watched at least twice.
SELECT account_id, video_url, count(*) AS watches, min(watch_ts) AS first_watch, max(watch_ts) AS last_watch
FROM watch_history GROUP BY account_id, video_url HAVING count(*) >= 2
