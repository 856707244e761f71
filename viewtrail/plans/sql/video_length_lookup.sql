-- One length per video URL: the largest non-null length.
SELECT video_url, CAST(max(length_s) AS BIGINT) AS length_s FROM video_lengths GROUP BY video_url
