-- Log, first and seasonal differences of monthly claims per model, and the restored series.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
mm AS (SELECT upper(trim(v.mdl_nm)) AS mdl_nm, CAST(date_trunc('month', c.ro_date) AS DATE) AS month, count(*) AS y
       FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk GROUP BY 1, 2),
sp AS (SELECT mdl_nm, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM mm GROUP BY 1),
s AS (SELECT sp.mdl_nm, sp.month, coalesce(mm.y, 0) AS y, row_number() OVER (PARTITION BY sp.mdl_nm ORDER BY sp.month) - 1 AS t
      FROM sp LEFT JOIN mm USING (mdl_nm, month)),
d AS (SELECT *, y - lag(y) OVER w AS d1, y - lag(y, 12) OVER w AS d12 FROM s WINDOW w AS (PARTITION BY mdl_nm ORDER BY t))
SELECT mdl_nm, month, CAST(y AS BIGINT) AS y, ln(1 + y) AS log_y, CAST(d1 AS BIGINT) AS d1, CAST(d12 AS BIGINT) AS d12,
       CAST(d12 - lag(d12) OVER (PARTITION BY mdl_nm ORDER BY t) AS BIGINT) AS d1_d12,
       CAST(first_value(y) OVER (PARTITION BY mdl_nm ORDER BY t) + coalesce(sum(d1) OVER (PARTITION BY mdl_nm ORDER BY t), 0) AS BIGINT) AS restored
FROM d
