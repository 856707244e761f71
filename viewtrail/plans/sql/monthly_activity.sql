-- Per account and month: watches, searches, comments, distinct videos, length.
WITH w AS (SELECT account_id, strftime(watch_ts, '%Y-%m') AS month, count(*) AS watches,
                  count(DISTINCT video_url) AS distinct_videos, sum(coalesce(length_s, 0)) AS watch_seconds
           FROM watch_history GROUP BY 1, 2),
     s AS (SELECT account_id, strftime(search_ts, '%Y-%m') AS month, count(*) AS searches
           FROM search_history GROUP BY 1, 2),
     c AS (SELECT account_id, strftime(comment_ts, '%Y-%m') AS month, count(*) AS comments
           FROM comments GROUP BY 1, 2),
     k AS (SELECT account_id, month FROM w UNION SELECT account_id, month FROM s
           UNION SELECT account_id, month FROM c)
SELECT k.account_id, k.month, coalesce(w.watches, 0) AS watches, coalesce(s.searches, 0) AS searches,
       coalesce(c.comments, 0) AS comments, coalesce(w.distinct_videos, 0) AS distinct_videos,
       CAST(coalesce(w.watch_seconds, 0) AS BIGINT) AS watch_seconds
FROM k LEFT JOIN w USING (account_id, month) LEFT JOIN s USING (account_id, month)
LEFT JOIN c USING (account_id, month)
