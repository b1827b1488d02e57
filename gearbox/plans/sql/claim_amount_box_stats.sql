-- Quartiles, whiskers and outliers of claim amounts per part family.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
v AS (SELECT p.part_family, CAST(c.claim_amt AS DOUBLE) AS x FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no WHERE c.claim_amt IS NOT NULL),
q AS (SELECT part_family, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.part_family, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       CAST(count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN v USING (part_family) GROUP BY q.part_family, q.n, q.q1, q.median, q.q3
