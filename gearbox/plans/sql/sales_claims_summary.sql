-- Vehicles built and sold, claims and amount per cohort, repair-or-sale month and build month.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
counted AS (
    SELECT c.clm_sk, c.ro_date, c.claim_amt, v.mdl_yr, upper(trim(v.mdl_nm)) AS mdl_nm, v.fctry_cd, v.af_off_date
    FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk
    WHERE NOT (c.camp_sk > 0 OR c.clm_no LIKE 'T%' OR c.clm_no LIKE 'R%' OR c.fail_part_no LIKE '08%'
               OR coalesce(c.subl_01_cd = 'GW', false) OR coalesce(c.subl_02_cd = 'GW', false))
      AND EXISTS (SELECT 1 FROM replaced_parts r JOIN part_catalog p ON p.part_no = r.repl_part_no
                  WHERE r.clm_sk = c.clm_sk AND r.repl_part_qty > 0 AND r.adj_part_qty > 0 AND p.shrt_part_no IN ('TSSW'))
),
u AS (
    SELECT mdl_yr, upper(trim(mdl_nm)) AS mdl_nm, fctry_cd,
           CASE WHEN retail_sale_date = DATE '9999-12-31' THEN '9999-12' ELSE strftime(retail_sale_date, '%Y-%m') END AS ro_month,
           strftime(af_off_date, '%Y-%m') AS af_month,
           CASE WHEN retail_sale_date = DATE '9999-12-31' THEN 0 ELSE 1 END AS s, 1 AS v, 0 AS q, CAST(0 AS DECIMAL(12,2)) AS a
    FROM vehicles WHERE retail_sale_date IS NOT NULL
    UNION ALL
    SELECT mdl_yr, mdl_nm, fctry_cd, strftime(ro_date, '%Y-%m'), strftime(af_off_date, '%Y-%m'), 0, 0, 1, coalesce(claim_amt, 0)
    FROM counted
)
SELECT mdl_yr, mdl_nm, fctry_cd, ro_month, af_month, CAST(sum(s) AS BIGINT) AS sale_qty, CAST(sum(v) AS BIGINT) AS veh_qty,
       CAST(sum(q) AS BIGINT) AS claim_qty, CAST(sum(a) AS DECIMAL(22,2)) AS claim_amt
FROM u GROUP BY ALL
