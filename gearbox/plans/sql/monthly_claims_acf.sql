-- Autocorrelation of monthly claims per model at lags 1..24.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
mm AS (SELECT upper(trim(v.mdl_nm)) AS mdl_nm, CAST(date_trunc('month', c.ro_date) AS DATE) AS month, count(*) AS y
       FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk GROUP BY 1, 2),
sp AS (SELECT mdl_nm, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM mm GROUP BY 1),
s AS (SELECT sp.mdl_nm, sp.month, coalesce(mm.y, 0) AS y, row_number() OVER (PARTITION BY sp.mdl_nm ORDER BY sp.month) - 1 AS t
      FROM sp LEFT JOIN mm USING (mdl_nm, month)),
c AS (SELECT *, y - avg(y) OVER (PARTITION BY mdl_nm) AS dv, count(*) OVER (PARTITION BY mdl_nm) AS n FROM s),
den AS (SELECT mdl_nm, sum(dv * dv) AS den, any_value(n) AS n FROM c GROUP BY 1),
k AS (SELECT unnest(range(1, 25)) AS lag)
SELECT a.mdl_nm, CAST(k.lag AS INTEGER) AS lag, CASE WHEN den.den > 0 THEN sum(a.dv * b.dv) / den.den END AS acf
FROM c a JOIN k ON true JOIN c b ON b.mdl_nm = a.mdl_nm AND b.t = a.t + k.lag JOIN den ON den.mdl_nm = a.mdl_nm
WHERE k.lag < den.n GROUP BY a.mdl_nm, k.lag, den.den
