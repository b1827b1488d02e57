-- States ranked by median claim amount (at least 100 claims), top 10.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
s AS (SELECT d.state_cd, count(*) AS claims, median(CAST(c.claim_amt AS DOUBLE)) AS median_amt, median(c.labor_hrs) AS median_labor
      FROM cur c JOIN dealers d ON d.dealer_cd = c.dealer_cd WHERE d.state_cd IS NOT NULL GROUP BY 1 HAVING count(*) >= 100)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY median_amt DESC NULLS LAST, state_cd) AS INTEGER) AS position, state_cd,
         CAST(claims AS BIGINT) AS claims, median_amt, median_labor FROM s) WHERE position <= 10
