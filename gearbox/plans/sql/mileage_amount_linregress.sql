-- Simple regression of claim amount on mileage per part family.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
d AS (SELECT p.part_family, CAST(c.ro_mileage AS DOUBLE) AS x, CAST(c.claim_amt AS DOUBLE) AS y
      FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no
      WHERE c.claim_amt IS NOT NULL AND c.ro_mileage BETWEEN 0 AND 300000),
g AS (SELECT part_family, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_slope(y, x) AS slope, regr_intercept(y, x) AS ic, corr(x, y) AS r FROM d GROUP BY 1)
SELECT part_family, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 3 AND sxx > 0 THEN slope END AS slope, CASE WHEN n >= 3 AND sxx > 0 THEN ic END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 THEN r END AS r,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS stderr
FROM g
