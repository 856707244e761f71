-- Per account, searches per day with a search.
SELECT account_id, CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(search_ts AS DATE)) AS avg_per_day
FROM search_history GROUP BY account_id
