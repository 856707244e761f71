-- Per account and month: channels first watched that month, channels watched.
WITH w AS (SELECT account_id, channel_url, strftime(watch_ts, '%Y-%m') AS month
           FROM watch_history WHERE channel_url IS NOT NULL),
     firsts AS (SELECT account_id, channel_url, min(month) AS month FROM w GROUP BY 1, 2)
SELECT m.account_id, m.month,
       (SELECT count(*) FROM firsts f WHERE f.account_id = m.account_id AND f.month = m.month) AS new_channels,
       m.channels
FROM (SELECT account_id, month, count(DISTINCT channel_url) AS channels FROM w GROUP BY 1, 2) m
