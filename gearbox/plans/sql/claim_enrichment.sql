-- Current claims with vehicle, part, repairing and selling dealer state.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT c.clm_sk, c.ro_date, c.claim_amt, v.mdl_yr, upper(trim(v.mdl_nm)) AS mdl_nm, v.fctry_cd,
       p.shrt_part_no, p.part_family, rd.state_cd AS repair_state, sd.state_cd AS sale_state
FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk
LEFT JOIN part_catalog p ON p.part_no = c.fail_part_no
LEFT JOIN dealers rd ON rd.dealer_cd = c.dealer_cd
LEFT JOIN dealers sd ON sd.dealer_cd = v.dealer_cd
