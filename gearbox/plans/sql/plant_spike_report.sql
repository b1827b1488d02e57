-- Readings that differ from the mean of the five around them by over three standard deviations.
WITH r AS (SELECT min(reading_id) AS reading_id, plant_cd, line_cd, metric, reading_ts, value FROM plant_readings WHERE value IS NOT NULL GROUP BY ALL),
w AS (SELECT *, CAST(count(*) OVER s AS INT) AS n_window, avg(value) OVER s AS m FROM r
      WINDOW s AS (PARTITION BY plant_cd, line_cd, metric ORDER BY reading_ts, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
d AS (SELECT *, CASE WHEN n_window >= 3 THEN m END AS centre_mean, CASE WHEN n_window >= 3 THEN value - m END AS deviation FROM w)
SELECT reading_id, plant_cd, line_cd, metric, reading_ts, value, n_window, centre_mean, deviation,
       coalesce(abs(deviation) > 3 * stddev_samp(deviation) OVER (PARTITION BY plant_cd, line_cd, metric), FALSE) AS is_spike FROM d
