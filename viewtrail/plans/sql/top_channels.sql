-- Per account, the ten most-watched channel URLs with their most frequent name.
WITH g AS (SELECT account_id, channel_url, count(*) AS watches FROM watch_history GROUP BY 1, 2),
     n AS (SELECT account_id, channel_url, channel_name FROM (
             SELECT account_id, channel_url, channel_name,
                    row_number() OVER (PARTITION BY account_id, channel_url ORDER BY count(*) DESC, channel_name) AS rk
             FROM watch_history WHERE channel_name IS NOT NULL GROUP BY 1, 2, 3) WHERE rk = 1)
SELECT account_id, channel_url, channel_name, watches FROM (
  SELECT g.account_id, g.channel_url, n.channel_name, g.watches,
         row_number() OVER (PARTITION BY g.account_id ORDER BY g.watches DESC, g.channel_url ASC NULLS LAST) AS rk
  FROM g LEFT JOIN n ON g.account_id = n.account_id AND g.channel_url IS NOT DISTINCT FROM n.channel_url)
WHERE rk <= 10
