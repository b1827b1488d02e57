-- What each failed part adds to the spread of claim amounts.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT fail_part_no, CASE WHEN count(claim_amt) > 0 THEN count(claim_amt) * pow(avg(CAST(claim_amt AS DOUBLE)) - (SELECT avg(CAST(claim_amt AS DOUBLE)) FROM cur), 2) END AS result
FROM cur GROUP BY 1
