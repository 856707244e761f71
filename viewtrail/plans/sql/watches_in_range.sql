-- Stored watches from 2020-03-01 (inclusive) to 2020-07-01 (exclusive).
SELECT * FROM watch_history
WHERE watch_ts >= TIMESTAMP '2020-03-01 00:00:00' AND watch_ts < TIMESTAMP '2020-07-01 00:00:00'
