-- Bernard median ranks of bench failures per test plan.
WITH f AS (SELECT test_plan, test_id, time_hrs FROM life_tests WHERE time_hrs > 0 AND upper(trim(status)) = 'FAILED')
SELECT test_plan, test_id, time_hrs, CAST(row_number() OVER w AS INTEGER) AS rank,
       (row_number() OVER w - 0.3) / (count(*) OVER (PARTITION BY test_plan) + 0.4) AS median_rank
FROM f WINDOW w AS (PARTITION BY test_plan ORDER BY time_hrs, test_id)
