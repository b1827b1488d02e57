-- Kaplan-Meier survival and cumulative hazard per test plan at each failure time.
WITH u AS (SELECT test_plan, time_hrs, upper(trim(status)) = 'FAILED' AS failed FROM life_tests WHERE time_hrs > 0),
t AS (SELECT test_plan, time_hrs, count(*) FILTER (WHERE failed) AS d,
             (SELECT count(*) FROM u u2 WHERE u2.test_plan = u.test_plan AND u2.time_hrs >= u.time_hrs) AS n
      FROM u GROUP BY test_plan, time_hrs HAVING count(*) FILTER (WHERE failed) > 0),
s AS (SELECT *, sum(CASE WHEN d < n THEN ln(1 - d / n) END) OVER w AS logs, sum(CASE WHEN d >= n THEN 1 ELSE 0 END) OVER w AS zeros
      FROM t WINDOW w AS (PARTITION BY test_plan ORDER BY time_hrs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT test_plan, time_hrs, CAST(n AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS failed,
       CASE WHEN zeros > 0 THEN 0.0 ELSE exp(coalesce(logs, 0)) END AS survival,
       CASE WHEN zeros > 0 THEN NULL ELSE -coalesce(logs, 0) END AS cum_hazard
FROM s
