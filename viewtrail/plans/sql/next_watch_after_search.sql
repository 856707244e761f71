-- For every search, the account's first watch at or after it.
WITH firsts AS (
  SELECT s.account_id, s.search_url, s.search_ts, s.search_query,
         min(w.watch_ts) AS next_watch_ts
  FROM search_history s LEFT JOIN watch_history w
    ON w.account_id = s.account_id AND w.watch_ts >= s.search_ts
  GROUP BY 1, 2, 3, 4
)
SELECT f.account_id, f.search_url, f.search_ts, f.search_query, f.next_watch_ts,
       (SELECT min(w.video_url) FROM watch_history w
        WHERE w.account_id = f.account_id AND w.watch_ts = f.next_watch_ts) AS next_video_url,
       epoch_us(f.next_watch_ts) / 1e6 - epoch_us(f.search_ts) / 1e6 AS gap_seconds
FROM firsts f
