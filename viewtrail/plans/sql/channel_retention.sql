-- Finds per month, and how many are still watched each number of months later.
WITH w AS (SELECT DISTINCT account_id, channel_url, CAST(date_trunc('month', watch_ts) AS DATE) AS month FROM watch_history),
     f AS (SELECT account_id, channel_url, min(month) AS found FROM w WHERE channel_url IS NOT NULL GROUP BY ALL),
     l AS (SELECT account_id, max(month) AS last FROM w GROUP BY ALL),
     o AS (SELECT f.*, unnest(range(0, date_diff('month', found, last) + 1)) AS months_since FROM f JOIN l USING (account_id))
SELECT strftime(found, '%Y-%m') AS found_month, CAST(months_since AS INTEGER) AS months_since,
       count(*) AS finds, count(w.month) AS still_watched, count(w.month) / count(*) AS retention
FROM o LEFT JOIN w ON w.account_id = o.account_id AND w.channel_url = o.channel_url
                  AND date_diff('month', found, w.month) = months_since
GROUP BY found, months_since
