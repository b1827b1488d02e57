-- First three readings per plant line and metric.
SELECT plant_cd, line_cd, metric, position, reading_id, reading_ts, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY plant_cd, line_cd, metric ORDER BY reading_ts, reading_id) AS INTEGER) AS position
  FROM plant_readings) WHERE position <= 3
