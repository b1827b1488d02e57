-- Gaussian kernel density of log claim amount per part family on a fixed grid.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
v AS (SELECT p.part_family, ln(CAST(c.claim_amt AS DOUBLE)) AS v FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no
      WHERE c.claim_amt > 0),
s AS (SELECT part_family, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v GROUP BY 1 HAVING count(*) >= 2),
g AS (SELECT round(2.0 + i * 0.1, 1) AS x FROM range(91) t(i))
SELECT s.part_family, g.x, sum(exp(-pow((g.x - v.v) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM s JOIN v USING (part_family), g GROUP BY s.part_family, g.x, s.n, s.h
