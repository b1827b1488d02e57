-- Cumulative defect rate per cohort (model year, model, factory) by months from start of sales.
WITH cur AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims c
    ) WHERE rn = 1
),
counted AS (
    SELECT c.clm_sk, c.ro_date, v.mdl_yr, upper(trim(v.mdl_nm)) AS mdl_nm, v.fctry_cd
    FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk
    WHERE NOT (c.camp_sk > 0 OR c.clm_no LIKE 'T%' OR c.clm_no LIKE 'R%' OR c.fail_part_no LIKE '08%'
               OR coalesce(c.subl_01_cd = 'GW', false) OR coalesce(c.subl_02_cd = 'GW', false))
      AND EXISTS (SELECT 1 FROM replaced_parts r JOIN part_catalog p ON p.part_no = r.repl_part_no
                  WHERE r.clm_sk = c.clm_sk AND r.repl_part_qty > 0 AND r.adj_part_qty > 0
                    AND p.shrt_part_no IN ('TSSW'))
),
sales AS (
    SELECT mdl_yr, upper(trim(mdl_nm)) AS mdl_nm, fctry_cd, date_trunc('month', retail_sale_date) AS m
    FROM vehicles WHERE retail_sale_date IS NOT NULL AND retail_sale_date <> DATE '9999-12-31'
),
events AS (
    SELECT mdl_yr, mdl_nm, fctry_cd, m, 1 AS s, 0 AS c FROM sales
    UNION ALL
    SELECT mdl_yr, mdl_nm, fctry_cd, date_trunc('month', ro_date), 0, 1 FROM counted
),
last_m AS (SELECT max(m) AS lm FROM events),
starts AS (SELECT mdl_yr, mdl_nm, fctry_cd, min(m) AS fm FROM sales GROUP BY ALL),
spine AS (
    SELECT s.mdl_yr, s.mdl_nm, s.fctry_cd, s.fm, CAST(g.m AS DATE) AS m
    FROM starts s, last_m l, LATERAL (SELECT unnest(generate_series(s.fm, l.lm - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m) g
)
SELECT sp.mdl_yr, sp.mdl_nm, sp.fctry_cd,
       CAST(date_diff('month', sp.fm, sp.m) AS INTEGER) AS mfss,
       strftime(sp.m, '%Y-%m') AS ro_month,
       CAST(sum(e.s) AS BIGINT) AS cum_sales,
       CAST(sum(e.c) AS BIGINT) AS cum_claims,
       100.0 * sum(e.c) / sum(e.s) AS cum_defect_rate
FROM spine sp
JOIN events e ON e.mdl_yr = sp.mdl_yr AND e.mdl_nm = sp.mdl_nm AND e.fctry_cd = sp.fctry_cd AND e.m <= sp.m
GROUP BY sp.mdl_yr, sp.mdl_nm, sp.fctry_cd, sp.fm, sp.m
