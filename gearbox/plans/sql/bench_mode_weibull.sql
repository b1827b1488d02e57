-- Weibull rank regression per component and failure mode, other modes counted as suspensions.
WITH u AS (SELECT component, test_id, time_hrs, upper(trim(status)) = 'FAILED' AS ok, upper(trim(failure_mode)) AS mode
           FROM life_tests WHERE time_hrs > 0),
m AS (SELECT DISTINCT component, mode AS failure_mode FROM u WHERE mode IS NOT NULL),
pu AS (SELECT m.component, m.failure_mode, u.test_id, u.time_hrs, u.ok AND coalesce(u.mode = m.failure_mode, false) AS failed
       FROM u JOIN m USING (component)),
o AS (SELECT *, count(*) OVER (PARTITION BY component, failure_mode) AS n,
             row_number() OVER (PARTITION BY component, failure_mode ORDER BY time_hrs, CASE WHEN failed THEN 0 ELSE 1 END, test_id) AS pos
      FROM pu),
a AS (SELECT *, sum(CASE WHEN failed THEN ln((n - pos + 1) / (n - pos + 2)) ELSE 0 END)
               OVER (PARTITION BY component, failure_mode ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS logp FROM o),
p AS (SELECT component, failure_mode, ln(time_hrs) AS y, ln(-ln(1 - (((n + 1) * (1 - exp(logp)) - 0.3) / (n + 0.4)))) AS x FROM a WHERE failed),
f AS (SELECT component, failure_mode, regr_slope(y, x) AS b, regr_intercept(y, x) AS ic, count(DISTINCT y) AS times FROM p GROUP BY 1, 2),
g AS (SELECT component, failure_mode, count(*) AS n_units, count(*) FILTER (WHERE failed) AS n_failures FROM pu GROUP BY 1, 2)
SELECT g.component, g.failure_mode, CAST(g.n_units AS BIGINT) AS n_units, CAST(g.n_failures AS BIGINT) AS n_failures,
       CASE WHEN f.times >= 2 THEN 1 / f.b END AS shape, CASE WHEN f.times >= 2 THEN exp(f.ic) END AS scale
FROM g LEFT JOIN f USING (component, failure_mode)
