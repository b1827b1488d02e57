-- Failure probability at 100, 500, 1000 hours and B10 life per test plan from the rank-regression fit.
WITH u AS (SELECT test_plan, test_id, time_hrs, upper(trim(status)) = 'FAILED' AS failed FROM life_tests WHERE time_hrs > 0),
o AS (SELECT *, count(*) OVER (PARTITION BY test_plan) AS n,
             row_number() OVER (PARTITION BY test_plan ORDER BY time_hrs, CASE WHEN failed THEN 0 ELSE 1 END, test_id) AS pos FROM u),
a AS (SELECT *, sum(CASE WHEN failed THEN ln((n - pos + 1) / (n - pos + 2)) ELSE 0 END)
               OVER (PARTITION BY test_plan ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS logp FROM o),
p AS (SELECT test_plan, ln(time_hrs) AS y, ln(-ln(1 - (((n + 1) * (1 - exp(logp)) - 0.3) / (n + 0.4)))) AS x FROM a WHERE failed),
f AS (SELECT g.test_plan, CASE WHEN count(DISTINCT p.y) >= 2 THEN 1 / regr_slope(p.y, p.x) END AS shape,
             CASE WHEN count(DISTINCT p.y) >= 2 THEN exp(regr_intercept(p.y, p.x)) END AS scale
      FROM (SELECT DISTINCT test_plan FROM u) g LEFT JOIN p USING (test_plan) GROUP BY g.test_plan)
SELECT test_plan, age_hrs, 1 - exp(-pow(age_hrs / scale, shape)) AS prob_fail, scale * pow(-ln(0.9), 1 / shape) AS b10_hrs
FROM f, (SELECT unnest([100.0, 500.0, 1000.0]) AS age_hrs) ages
