-- Weibull rank regression per test plan: ln t on ln(-ln(1 - F)).
WITH u AS (SELECT test_plan, component, test_id, time_hrs, upper(trim(status)) = 'FAILED' AS failed FROM life_tests WHERE time_hrs > 0),
o AS (SELECT *, count(*) OVER (PARTITION BY test_plan) AS n,
             row_number() OVER (PARTITION BY test_plan ORDER BY time_hrs, CASE WHEN failed THEN 0 ELSE 1 END, test_id) AS pos FROM u),
a AS (SELECT *, n - pos + 1 AS rr,
             sum(CASE WHEN failed THEN ln((n - pos + 1) / (n - pos + 2)) ELSE 0 END)
               OVER (PARTITION BY test_plan ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS logp FROM o),
p AS (SELECT test_plan, ln(time_hrs) AS y, ln(-ln(1 - (((n + 1) * (1 - exp(logp)) - 0.3) / (n + 0.4)))) AS x FROM a WHERE failed),
f AS (SELECT test_plan, regr_slope(y, x) AS b, regr_intercept(y, x) AS ic, count(DISTINCT y) AS times FROM p GROUP BY 1),
g AS (SELECT test_plan, min(component) AS component, count(*) AS n_units, count(*) FILTER (WHERE failed) AS n_failures FROM u GROUP BY 1)
SELECT g.test_plan, g.component, CAST(g.n_units AS BIGINT) AS n_units, CAST(g.n_failures AS BIGINT) AS n_failures,
       CASE WHEN f.times >= 2 THEN 1 / f.b END AS shape, CASE WHEN f.times >= 2 THEN exp(f.ic) END AS scale
FROM g LEFT JOIN f USING (test_plan)
