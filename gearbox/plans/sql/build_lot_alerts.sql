-- First-year repair share per production lot against its model's.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
v AS (SELECT vin_sk, mdl_yr, upper(trim(mdl_nm)) AS mdl_nm, fctry_cd, CAST(date_trunc('month', af_off_date) AS DATE) AS build_month, retail_sale_date AS s
      FROM vehicles WHERE retail_sale_date <> DATE '9999-12-31' AND retail_sale_date <= (SELECT max(ro_date) FROM claims) - 365),
w AS (SELECT v.*, EXISTS (SELECT 1 FROM cur c WHERE c.vin_sk = v.vin_sk AND c.camp_sk <= 0 AND c.ro_date <= v.s + 365) AS failed FROM v),
l AS (SELECT mdl_yr, mdl_nm, fctry_cd, build_month, count(*) AS n_vehicles, count(*) FILTER (WHERE failed) AS n_failed FROM w GROUP BY ALL),
m AS (SELECT *, n_failed / n_vehicles AS fail_rate, CAST(sum(n_failed) OVER (PARTITION BY mdl_yr, mdl_nm) AS DOUBLE) / sum(n_vehicles) OVER (PARTITION BY mdl_yr, mdl_nm) AS model_rate FROM l)
SELECT *, model_rate + 3 * sqrt(model_rate * (1 - model_rate) / n_vehicles) AS upper_limit, fail_rate > upper_limit AS is_suspect FROM m
