-- Holdout MAPE of naive and seasonal-naive forecasts over the last 12 months.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
mm AS (SELECT upper(trim(v.mdl_nm)) AS mdl_nm, CAST(date_trunc('month', c.ro_date) AS DATE) AS month, count(*) AS y
       FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk GROUP BY 1, 2),
sp AS (SELECT mdl_nm, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM mm GROUP BY 1),
s AS (SELECT sp.mdl_nm, sp.month, coalesce(mm.y, 0) AS y, row_number() OVER (PARTITION BY sp.mdl_nm ORDER BY sp.month) - 1 AS t
      FROM sp LEFT JOIN mm USING (mdl_nm, month)),
n AS (SELECT mdl_nm, count(*) AS n FROM s GROUP BY 1 HAVING count(*) >= 25),
h AS (SELECT s.*, n.n, lag(s.y, 12) OVER (PARTITION BY s.mdl_nm ORDER BY s.t) AS sy FROM s JOIN n USING (mdl_nm)),
lt AS (SELECT mdl_nm, y AS naive FROM h WHERE t = n - 13)
SELECT mdl_nm, method, CAST(months AS INTEGER) AS months, mape FROM (
  SELECT h.mdl_nm, count(*) AS months,
         avg(CASE WHEN y > 0 THEN 100.0 * abs(y - lt.naive) / y END) AS naive,
         avg(CASE WHEN y > 0 THEN 100.0 * abs(y - sy) / y END) AS seasonal_naive
  FROM h JOIN lt USING (mdl_nm) WHERE t >= n - 12 GROUP BY h.mdl_nm)
UNPIVOT INCLUDE NULLS (mape FOR method IN (naive, seasonal_naive))
