-- Per account, the five most-viewed (title, channel) after the cutoff.
SELECT account_id, title, channel_name, views FROM (
  SELECT account_id, title, channel_name, count(*) AS views,
         row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC,
                            title ASC NULLS LAST, channel_name ASC NULLS LAST) AS rk
  FROM watch_history WHERE watch_ts > TIMESTAMP '2020-05-15 00:00:00'
  GROUP BY account_id, title, channel_name)
WHERE rk <= 5
