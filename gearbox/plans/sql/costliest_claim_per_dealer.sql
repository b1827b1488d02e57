-- Most expensive claim per repairing dealer, ties to the smaller claim key.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT dealer_cd, clm_sk, claim_amt, fail_part_no FROM (
  SELECT dealer_cd, clm_sk, claim_amt, fail_part_no,
         row_number() OVER (PARTITION BY dealer_cd ORDER BY claim_amt DESC, clm_sk) AS r
  FROM cur WHERE claim_amt IS NOT NULL) WHERE r = 1
