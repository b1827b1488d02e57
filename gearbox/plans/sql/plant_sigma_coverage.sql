-- Share of readings within 1, 2, 3 standard deviations of their series mean.
WITH r AS (SELECT DISTINCT plant_cd, line_cd, metric, reading_ts, value FROM plant_readings WHERE value IS NOT NULL),
s AS (SELECT plant_cd, line_cd, metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std FROM r GROUP BY 1, 2, 3)
SELECT s.plant_cd, s.line_cd, s.metric, CAST(s.n AS BIGINT) AS n, s.mean, s.std,
       CASE WHEN s.std > 0 THEN avg(CASE WHEN abs(r.value - s.mean) / s.std <= 1 THEN 1.0 ELSE 0.0 END) END AS within_1,
       CASE WHEN s.std > 0 THEN avg(CASE WHEN abs(r.value - s.mean) / s.std <= 2 THEN 1.0 ELSE 0.0 END) END AS within_2,
       CASE WHEN s.std > 0 THEN avg(CASE WHEN abs(r.value - s.mean) / s.std <= 3 THEN 1.0 ELSE 0.0 END) END AS within_3
FROM s JOIN r USING (plant_cd, line_cd, metric) GROUP BY s.plant_cd, s.line_cd, s.metric, s.n, s.mean, s.std
