-- Crow-AMSAA fit of cumulative claims against days since a model's first sale.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
st AS (SELECT upper(trim(mdl_nm)) AS mdl_nm, min(retail_sale_date) AS start FROM vehicles
       WHERE retail_sale_date IS NOT NULL AND retail_sale_date <> DATE '9999-12-31' GROUP BY 1),
ev AS (SELECT st.mdl_nm, c.ro_date - st.start + 1 AS t FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk
       JOIN st ON st.mdl_nm = upper(trim(v.mdl_nm)) WHERE c.camp_sk <= 0 AND c.ro_date >= st.start),
pt AS (SELECT mdl_nm, t, sum(count(*)) OVER (PARTITION BY mdl_nm ORDER BY t) AS cn, count(*) AS k FROM ev GROUP BY 1, 2),
f AS (SELECT mdl_nm, CAST(sum(k) AS BIGINT) AS n_events, CAST(count(*) AS BIGINT) AS n_points,
             regr_slope(ln(cn), ln(t)) AS b, regr_intercept(ln(cn), ln(t)) AS a FROM pt GROUP BY 1)
SELECT mdl_nm, n_events, n_points, CASE WHEN n_points >= 2 THEN b END AS beta, CASE WHEN n_points >= 2 THEN exp(a) END AS lambda,
       CASE WHEN n_points >= 2 THEN exp(a) * pow(5479, b) END AS forecast_n
FROM f
