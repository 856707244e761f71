-- Per account: comments, those on a video watched by then, share.
SELECT c.account_id, count(*) AS comments,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM watch_history w WHERE w.account_id = c.account_id
                                      AND w.video_url = c.video_url AND w.watch_ts <= c.comment_ts)) AS on_watched,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM watch_history w WHERE w.account_id = c.account_id
                                      AND w.video_url = c.video_url AND w.watch_ts <= c.comment_ts)) AS DOUBLE)
         / count(*) AS share
FROM comments c GROUP BY c.account_id
