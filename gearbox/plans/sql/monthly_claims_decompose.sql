-- Additive decomposition of monthly claims per model: centred 2x12 trend, centred monthly seasonal, residual.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
mm AS (SELECT upper(trim(v.mdl_nm)) AS mdl_nm, CAST(date_trunc('month', c.ro_date) AS DATE) AS month, count(*) AS y
       FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk GROUP BY 1, 2),
sp AS (SELECT mdl_nm, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM mm GROUP BY 1),
s AS (SELECT sp.mdl_nm, sp.month, coalesce(mm.y, 0) AS y, row_number() OVER (PARTITION BY sp.mdl_nm ORDER BY sp.month) AS t
      FROM sp LEFT JOIN mm USING (mdl_nm, month)),
tr AS (SELECT a.mdl_nm, a.month, a.y,
              CASE WHEN count(b.y) = 13 THEN (sum(b.y) - 0.5 * sum(b.y) FILTER (WHERE abs(b.t - a.t) = 6)) / 12 END AS trend
       FROM s a JOIN s b ON b.mdl_nm = a.mdl_nm AND b.t BETWEEN a.t - 6 AND a.t + 6 GROUP BY a.mdl_nm, a.month, a.y),
pos AS (SELECT mdl_nm, month(month) AS p, avg(y - trend) AS raw FROM tr WHERE trend IS NOT NULL GROUP BY 1, 2),
se AS (SELECT mdl_nm, p, raw - avg(raw) OVER (PARTITION BY mdl_nm) AS seasonal FROM pos)
SELECT tr.mdl_nm, tr.month, CAST(tr.y AS BIGINT) AS y, tr.trend, se.seasonal, tr.y - tr.trend - se.seasonal AS resid
FROM tr LEFT JOIN se ON se.mdl_nm = tr.mdl_nm AND se.p = month(tr.month)
