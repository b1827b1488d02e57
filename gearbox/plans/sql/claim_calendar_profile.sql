-- Receipts by weekday (Monday 0) and hour, all 168 slots.
WITH c AS (SELECT CAST((dayofweek(timezone('UTC', processed_ts)) + 6) % 7 AS INTEGER) AS weekday, CAST(hour(timezone('UTC', processed_ts)) AS INTEGER) AS hour, count(*) AS n
           FROM claims GROUP BY 1, 2),
s AS (SELECT CAST(i // 24 AS INTEGER) AS weekday, CAST(i % 24 AS INTEGER) AS hour FROM range(168) t(i))
SELECT s.weekday, s.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / (SELECT count(*) FROM claims) AS share
FROM s LEFT JOIN c USING (weekday, hour)
