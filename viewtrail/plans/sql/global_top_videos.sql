-- The hundred videos watched by the most distinct accounts, with each
-- video's most frequent non-null title.
WITH counts AS (
  SELECT video_url, count(DISTINCT account_id) AS accounts, count(*) AS watches
  FROM watch_history GROUP BY video_url
), titles AS (
  SELECT video_url, title FROM (
    SELECT video_url, title, row_number() OVER (PARTITION BY video_url ORDER BY count(*) DESC, title) AS rk
    FROM watch_history WHERE title IS NOT NULL GROUP BY video_url, title)
  WHERE rk = 1
)
SELECT c.video_url, t.title, c.accounts, c.watches
FROM (SELECT * FROM counts ORDER BY accounts DESC, watches DESC, video_url LIMIT 100) c
LEFT JOIN titles t USING (video_url)
