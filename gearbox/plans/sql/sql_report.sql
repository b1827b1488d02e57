-- Claims and their cost in 2016 per state of the repairing dealer, for one model.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT d.state_cd, count(*) AS claims, CAST(sum(c.claim_amt) AS DECIMAL(22,2)) AS claim_amt
FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk AND upper(trim(v.mdl_nm)) = 'ALDER' LEFT JOIN dealers d ON d.dealer_cd = c.dealer_cd
WHERE c.ro_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1
