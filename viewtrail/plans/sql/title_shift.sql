-- Per account and (title, channel): views before and after the cutoff.
SELECT account_id, title, channel_name,
       count(*) FILTER (WHERE watch_ts <= TIMESTAMP '2020-05-15 00:00:00') AS views_before,
       count(*) FILTER (WHERE watch_ts > TIMESTAMP '2020-05-15 00:00:00') AS views_after,
       count(*) FILTER (WHERE watch_ts > TIMESTAMP '2020-05-15 00:00:00')
         - count(*) FILTER (WHERE watch_ts <= TIMESTAMP '2020-05-15 00:00:00') AS change
FROM watch_history GROUP BY account_id, title, channel_name
