-- Per channel URL: accounts watching it, subscribed to it, and both.
WITH w AS (SELECT DISTINCT channel_url, account_id FROM watch_history WHERE channel_url IS NOT NULL),
     s AS (SELECT DISTINCT channel_url, account_id FROM subscriptions WHERE channel_url IS NOT NULL)
SELECT coalesce(w.channel_url, s.channel_url) AS channel_url,
       count(w.account_id) AS watchers, count(s.account_id) AS subscribers,
       count(*) FILTER (WHERE w.account_id IS NOT NULL AND s.account_id IS NOT NULL) AS both
FROM w FULL JOIN s ON w.channel_url = s.channel_url AND w.account_id = s.account_id
GROUP BY coalesce(w.channel_url, s.channel_url)
