-- Per account and query, searches whose whole-second time moved twelve
-- months later (month end to month end) is after 2021-05-10 00:00:00.
WITH moved AS (
  SELECT account_id, search_query,
    CASE WHEN CAST(search_ts AS DATE) = last_day(CAST(search_ts AS DATE))
         THEN last_day(CAST(search_ts AS DATE) + INTERVAL 12 MONTH)
         ELSE CAST(CAST(search_ts AS DATE) + INTERVAL 12 MONTH AS DATE) END
      + (date_trunc('second', search_ts) - CAST(CAST(search_ts AS DATE) AS TIMESTAMP)) AS moved_ts
  FROM search_history)
SELECT account_id, search_query, count(search_query) AS search_count
FROM moved WHERE moved_ts > TIMESTAMP '2021-05-10 00:00:00'
GROUP BY account_id, search_query
