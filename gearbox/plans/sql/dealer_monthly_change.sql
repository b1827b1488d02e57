-- Monthly claims per dealer, empty months filled, with change from the previous month.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
m AS (SELECT dealer_cd, date_trunc('month', ro_date) AS month, count(*) AS claims FROM cur GROUP BY 1, 2),
sp AS (SELECT dealer_cd, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m GROUP BY 1),
f AS (SELECT sp.dealer_cd, sp.month, coalesce(m.claims, 0) AS claims FROM sp LEFT JOIN m ON m.dealer_cd = sp.dealer_cd AND m.month = sp.month),
l AS (SELECT *, lag(claims) OVER (PARTITION BY dealer_cd ORDER BY month) AS prev FROM f)
SELECT dealer_cd, month, CAST(claims AS BIGINT) AS claims, CAST(prev AS BIGINT) AS prev_claims, CAST(claims - prev AS BIGINT) AS change,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (claims - prev) / prev END AS pct_change
FROM l
