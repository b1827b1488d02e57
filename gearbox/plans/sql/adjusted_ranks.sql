-- Johnson adjusted ranks (closed form of the recurrence) and median ranks per test plan.
WITH u AS (SELECT test_plan, component, test_id, time_hrs, upper(trim(status)) = 'FAILED' AS failed FROM life_tests WHERE time_hrs > 0),
o AS (SELECT *, count(*) OVER (PARTITION BY test_plan) AS n,
             row_number() OVER (PARTITION BY test_plan ORDER BY time_hrs, CASE WHEN failed THEN 0 ELSE 1 END, test_id) AS pos FROM u),
a AS (SELECT *, n - pos + 1 AS rr,
             sum(CASE WHEN failed THEN ln((n - pos + 1) / (n - pos + 2)) ELSE 0 END)
               OVER (PARTITION BY test_plan ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS logp FROM o)
SELECT test_plan, test_id, time_hrs, failed, CAST(rr AS INTEGER) AS reverse_rank,
       CASE WHEN failed THEN (n + 1) * (1 - exp(logp)) END AS adjusted_rank,
       CASE WHEN failed THEN ((n + 1) * (1 - exp(logp)) - 0.3) / (n + 0.4) END AS median_rank
FROM a
