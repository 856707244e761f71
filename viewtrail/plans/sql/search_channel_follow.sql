-- Per account, query and channel: searches whose first following watch is on it.
WITH firsts AS (
  SELECT s.account_id, s.search_url, s.search_ts, s.search_query, min(w.watch_ts) AS next_watch_ts
  FROM search_history s JOIN watch_history w
    ON w.account_id = s.account_id AND w.watch_ts >= s.search_ts
  GROUP BY 1, 2, 3, 4
), picked AS (
  SELECT f.*, (SELECT min(w.video_url) FROM watch_history w
               WHERE w.account_id = f.account_id AND w.watch_ts = f.next_watch_ts) AS next_video_url
  FROM firsts f
)
SELECT p.account_id, p.search_query, w.channel_url, count(*) AS follows
FROM picked p JOIN watch_history w
  ON w.account_id = p.account_id AND w.video_url = p.next_video_url AND w.watch_ts = p.next_watch_ts
GROUP BY 1, 2, 3
