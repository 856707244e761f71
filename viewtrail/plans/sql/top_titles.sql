-- Per account, the ten most-watched titles (the NULL title scores 0).
SELECT account_id, title, watch_count FROM (
  SELECT account_id, title, count(title) AS watch_count,
         row_number() OVER (PARTITION BY account_id ORDER BY count(title) DESC, title ASC NULLS LAST) AS rk
  FROM watch_history GROUP BY account_id, title)
WHERE rk <= 10
