-- Claims per thousand and cost per vehicle at risk by calendar months in service, per model year and model.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
cut AS (SELECT max(ro_date) AS cut FROM claims),
v AS (SELECT vin_sk, mdl_yr, upper(trim(mdl_nm)) AS mdl_nm, retail_sale_date,
             (year(cut) - year(retail_sale_date)) * 12 + month(cut) - month(retail_sale_date) AS last_mis
      FROM vehicles, cut WHERE retail_sale_date IS NOT NULL AND retail_sale_date <> DATE '9999-12-31' AND retail_sale_date <= cut),
g AS (SELECT mdl_yr, mdl_nm, unnest(range(0, max(last_mis) + 1)) AS mis FROM v GROUP BY 1, 2),
e AS (SELECT g.mdl_yr, g.mdl_nm, g.mis, count(v.vin_sk) AS at_risk FROM g JOIN v ON v.mdl_yr = g.mdl_yr AND v.mdl_nm = g.mdl_nm AND v.last_mis >= g.mis
      GROUP BY 1, 2, 3),
c AS (SELECT v.mdl_yr, v.mdl_nm, (year(c.ro_date) - year(v.retail_sale_date)) * 12 + month(c.ro_date) - month(v.retail_sale_date) AS mis, count(*) AS n,
             sum(c.claim_amt) AS amt
      FROM cur c JOIN v ON v.vin_sk = c.vin_sk WHERE c.camp_sk <= 0 AND c.ro_date >= v.retail_sale_date GROUP BY 1, 2, 3)
SELECT e.mdl_yr, e.mdl_nm, CAST(e.mis AS INTEGER) AS mis, CAST(e.at_risk AS BIGINT) AS at_risk, CAST(coalesce(c.n, 0) AS BIGINT) AS claims,
       1000.0 * coalesce(c.n, 0) / e.at_risk AS per_thousand,
       sum(1000.0 * coalesce(c.n, 0) / e.at_risk) OVER (PARTITION BY e.mdl_yr, e.mdl_nm ORDER BY e.mis) AS cum_per_thousand,
       CAST(coalesce(c.amt, 0) AS DECIMAL(22,2)) AS amount,
       CAST(coalesce(c.amt, 0) AS DOUBLE) / e.at_risk AS cost_per_unit,
       sum(CAST(coalesce(c.amt, 0) AS DOUBLE) / e.at_risk) OVER (PARTITION BY e.mdl_yr, e.mdl_nm ORDER BY e.mis) AS cum_cost_per_unit
FROM e LEFT JOIN c USING (mdl_yr, mdl_nm, mis)
