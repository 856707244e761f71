-- Per account and month: channels watched for the last time that month,
-- and channels watched that month.
WITH w AS (SELECT DISTINCT account_id, strftime(watch_ts, '%Y-%m') AS month, channel_url
           FROM watch_history WHERE channel_url IS NOT NULL),
     lasts AS (SELECT account_id, channel_url, max(month) AS month FROM w GROUP BY 1, 2)
SELECT m.account_id, m.month,
       (SELECT count(*) FROM lasts l WHERE l.account_id = m.account_id AND l.month = m.month) AS lost_channels,
       m.channels
FROM (SELECT account_id, month, count(*) AS channels FROM w GROUP BY 1, 2) m
