-- Hourly series with empty hours linearly interpolated inside the observed span.
WITH r AS (SELECT DISTINCT plant_cd, line_cd, metric, reading_ts, value FROM plant_readings WHERE value IS NOT NULL),
h AS (SELECT plant_cd, line_cd, metric, date_trunc('hour', timezone('UTC', reading_ts)) AS hour, avg(value) AS raw FROM r GROUP BY 1, 2, 3, 4),
g AS (SELECT plant_cd, line_cd, metric, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY 1, 2, 3),
f AS (SELECT g.*, h.raw, epoch(g.hour) / 3600 AS p FROM g LEFT JOIN h USING (plant_cd, line_cd, metric, hour)),
n AS (SELECT *,
        last_value(CASE WHEN raw IS NOT NULL THEN p END IGNORE NULLS) OVER w1 AS p0,
        last_value(raw IGNORE NULLS) OVER w1 AS v0,
        first_value(CASE WHEN raw IS NOT NULL THEN p END IGNORE NULLS) OVER w2 AS p1,
        first_value(raw IGNORE NULLS) OVER w2 AS v1
      FROM f WINDOW w1 AS (PARTITION BY plant_cd, line_cd, metric ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    w2 AS (PARTITION BY plant_cd, line_cd, metric ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT plant_cd, line_cd, metric, hour, raw, coalesce(raw, v0 + (v1 - v0) * (p - p0) / (p1 - p0)) AS filled, raw IS NULL AS was_missing FROM n
