-- Monthly summary per plant and metric, labelled by month end, empty months included.
WITH r AS (SELECT DISTINCT plant_cd, line_cd, metric, reading_ts, value FROM plant_readings WHERE value IS NOT NULL),
m AS (SELECT plant_cd, metric, date_trunc('month', CAST(timezone('UTC', reading_ts) AS DATE)) AS month, count(*) AS n, avg(value) AS mean,
             min(value) AS mn, max(value) AS mx FROM r GROUP BY 1, 2, 3),
sp AS (SELECT plant_cd, metric, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m GROUP BY 1, 2)
SELECT sp.plant_cd, sp.metric, CAST(last_day(sp.month) AS DATE) AS month_end, CAST(coalesce(m.n, 0) AS BIGINT) AS n,
       m.mean, m.mn AS min, m.mx AS max
FROM sp LEFT JOIN m ON m.plant_cd = sp.plant_cd AND m.metric = sp.metric AND m.month = sp.month
