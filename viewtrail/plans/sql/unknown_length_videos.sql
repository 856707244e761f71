-- Watched videos without a known length.
SELECT video_url, count(*) AS watches, count(DISTINCT account_id) AS accounts
FROM watch_history WHERE length_s IS NULL GROUP BY video_url
