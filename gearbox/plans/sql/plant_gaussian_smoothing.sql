-- Centred Gaussian-weighted smoothing of daily means per series (offsets -3..3, sigma 2).
WITH r AS (SELECT DISTINCT plant_cd, line_cd, metric, reading_ts, value FROM plant_readings WHERE value IS NOT NULL),
d AS (SELECT plant_cd, line_cd, metric, CAST(timezone('UTC', reading_ts) AS DATE) AS day, avg(value) AS x,
             row_number() OVER (PARTITION BY plant_cd, line_cd, metric ORDER BY CAST(timezone('UTC', reading_ts) AS DATE)) AS i
      FROM r GROUP BY 1, 2, 3, 4)
SELECT a.plant_cd, a.line_cd, a.metric, a.day, a.x, sum(exp(-((b.i - a.i) ^ 2) / 8.0) * b.x) / sum(exp(-((b.i - a.i) ^ 2) / 8.0)) AS smooth
FROM d a JOIN d b ON b.plant_cd = a.plant_cd AND b.line_cd = a.line_cd AND b.metric = a.metric AND b.i BETWEEN a.i - 3 AND a.i + 3
GROUP BY a.plant_cd, a.line_cd, a.metric, a.day, a.x
