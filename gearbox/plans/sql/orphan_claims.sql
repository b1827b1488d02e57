-- Current claims on unknown vehicles.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT clm_sk, vin_sk, ro_date, dealer_cd, claim_amt FROM cur
WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vin_sk = cur.vin_sk)
