-- Days from sale to first TSSW claim per sold vehicle; others suspended at the data cut.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
fc AS (SELECT c.vin_sk, min(c.ro_date) AS first_fail FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no
       WHERE c.camp_sk <= 0 AND p.shrt_part_no = 'TSSW' GROUP BY 1),
cut AS (SELECT max(ro_date) AS cut FROM claims)
SELECT 'TSSW' AS shrt_part_no, v.vin_sk, v.mdl_yr, upper(trim(v.mdl_nm)) AS mdl_nm,
       CAST(CASE WHEN fc.first_fail IS NOT NULL THEN greatest(fc.first_fail - v.retail_sale_date, 0) ELSE cut.cut - v.retail_sale_date END AS INTEGER) AS time_days,
       fc.first_fail IS NOT NULL AS failed
FROM vehicles v LEFT JOIN fc ON fc.vin_sk = v.vin_sk, cut
WHERE v.retail_sale_date IS NOT NULL AND v.retail_sale_date <> DATE '9999-12-31'
