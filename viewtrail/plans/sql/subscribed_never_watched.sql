-- Subscriptions whose channel URL the account never watched.
SELECT s.account_id, s.channel_id, s.channel_name, s.channel_url
FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM watch_history w
                  WHERE w.account_id = s.account_id AND w.channel_url = s.channel_url)
