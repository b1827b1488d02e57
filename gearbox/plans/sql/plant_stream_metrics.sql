-- Per series: distinct readings, value range and the latest reading (ties: larger value).
WITH r AS (SELECT DISTINCT plant_cd, line_cd, metric, reading_ts, value FROM plant_readings WHERE value IS NOT NULL)
SELECT plant_cd, line_cd, metric, CAST(count(*) AS BIGINT) AS n, min(value) AS min_value, max(value) AS max_value,
       max(reading_ts) AS latest_ts, arg_max(value, (reading_ts, value)) AS latest_value
FROM r GROUP BY 1, 2, 3
