-- Channel URLs seen under two or more names.
WITH p AS (SELECT channel_url, channel_name FROM watch_history
           UNION SELECT channel_url, channel_name FROM subscriptions)
SELECT channel_url, list_sort(list(channel_name)) AS names, count(*) AS n_names
FROM p WHERE channel_url IS NOT NULL AND channel_name IS NOT NULL
GROUP BY channel_url HAVING count(*) >= 2
