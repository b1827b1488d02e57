-- Daily individuals chart per plant line and metric.
WITH r AS (SELECT DISTINCT plant_cd, line_cd, metric, reading_ts, value FROM plant_readings WHERE value IS NOT NULL),
d AS (SELECT plant_cd, line_cd, metric, CAST(timezone('UTC', reading_ts) AS DATE) AS day, avg(value) AS x FROM r GROUP BY 1, 2, 3, 4),
c AS (SELECT *, abs(x - lag(x) OVER (PARTITION BY plant_cd, line_cd, metric ORDER BY day)) AS moving_range,
             avg(x) OVER (PARTITION BY plant_cd, line_cd, metric) AS centre FROM d)
SELECT plant_cd, line_cd, metric, day, x, moving_range, centre, centre + 3 AS ucl, centre - 3 AS lcl,
       x > centre + 3 OR x < centre - 3 AS out_of_control
FROM c
