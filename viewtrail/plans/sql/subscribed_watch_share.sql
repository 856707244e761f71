-- Per account and month: watches, those on a subscribed channel URL, share.
SELECT account_id, strftime(watch_ts, '%Y-%m') AS month, count(*) AS watches,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM subscriptions s
                                      WHERE s.account_id = w.account_id AND s.channel_url = w.channel_url))
         AS subscribed_watches,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM subscriptions s
                                           WHERE s.account_id = w.account_id AND s.channel_url = w.channel_url))
            AS DOUBLE) / count(*) AS share
FROM watch_history w GROUP BY 1, 2
