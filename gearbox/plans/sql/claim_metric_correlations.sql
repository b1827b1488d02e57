-- Pearson correlation and sample covariance of each ordered pair of claim measures.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
v AS (SELECT CASE WHEN ro_mileage <= 300000 THEN CAST(ro_mileage AS DOUBLE) END AS ro_mileage, CAST(claim_amt AS DOUBLE) AS claim_amt, labor_hrs FROM cur),
p AS (
  SELECT 'ro_mileage' AS a, 'claim_amt' AS b, count(*) FILTER (WHERE ro_mileage IS NOT NULL AND claim_amt IS NOT NULL) AS n, corr(ro_mileage, claim_amt) AS r, covar_samp(ro_mileage, claim_amt) AS c FROM v
  UNION ALL SELECT 'ro_mileage', 'labor_hrs', count(*) FILTER (WHERE ro_mileage IS NOT NULL AND labor_hrs IS NOT NULL), corr(ro_mileage, labor_hrs), covar_samp(ro_mileage, labor_hrs) FROM v
  UNION ALL SELECT 'claim_amt', 'labor_hrs', count(*) FILTER (WHERE claim_amt IS NOT NULL AND labor_hrs IS NOT NULL), corr(claim_amt, labor_hrs), covar_samp(claim_amt, labor_hrs) FROM v)
SELECT a AS var_a, b AS var_b, CAST(n AS BIGINT) AS n, r AS corr, c AS cov FROM p
UNION ALL SELECT b, a, CAST(n AS BIGINT), r, c FROM p
