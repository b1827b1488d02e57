-- Failures expected within a year among running vehicles, from each cohort's rank-regression fit.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
fc AS (SELECT c.vin_sk, min(c.ro_date) AS first_fail FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no
       WHERE c.camp_sk <= 0 AND p.shrt_part_no = 'TSSW' GROUP BY 1),
u AS (SELECT v.vin_sk, v.mdl_yr, upper(trim(v.mdl_nm)) AS mdl_nm, fc.first_fail IS NOT NULL AS failed,
             CASE WHEN fc.first_fail IS NOT NULL THEN greatest(fc.first_fail - v.retail_sale_date, 0)
                  ELSE greatest((SELECT max(ro_date) FROM claims) - v.retail_sale_date, 0) END + 1 AS t
      FROM vehicles v LEFT JOIN fc ON fc.vin_sk = v.vin_sk
      WHERE v.retail_sale_date IS NOT NULL AND v.retail_sale_date <> DATE '9999-12-31'),
o AS (SELECT *, count(*) OVER (PARTITION BY mdl_yr, mdl_nm) AS n,
             row_number() OVER (PARTITION BY mdl_yr, mdl_nm ORDER BY t, CASE WHEN failed THEN 0 ELSE 1 END, vin_sk) AS pos FROM u),
a AS (SELECT *, sum(CASE WHEN failed THEN ln((n - pos + 1) / (n - pos + 2)) ELSE 0 END)
               OVER (PARTITION BY mdl_yr, mdl_nm ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS logp FROM o),
p AS (SELECT mdl_yr, mdl_nm, ln(t) AS y, ln(-ln(1 - (((n + 1) * (1 - exp(logp)) - 0.3) / (n + 0.4)))) AS x FROM a WHERE failed),
f AS (SELECT mdl_yr, mdl_nm, regr_slope(y, x) AS b, regr_intercept(y, x) AS ic, count(DISTINCT y) AS times FROM p GROUP BY 1, 2),
g AS (SELECT mdl_yr, mdl_nm, CASE WHEN times >= 2 THEN 1 / b END AS k, exp(ic) AS s FROM f)
SELECT u.mdl_yr, u.mdl_nm, count(*) FILTER (WHERE NOT failed) AS n_at_risk,
       CASE WHEN any_value(k) IS NOT NULL THEN coalesce(sum(1 - exp(pow(t / s, k) - pow((t + 365) / s, k))) FILTER (WHERE NOT failed), 0) END AS expected_failures
FROM u LEFT JOIN g USING (mdl_yr, mdl_nm) GROUP BY 1, 2
