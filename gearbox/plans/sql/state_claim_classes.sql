-- Claims per dealer state, every state, in five shade classes.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
s AS (SELECT d.state_cd, count(*) AS n FROM cur c JOIN dealers d ON d.dealer_cd = c.dealer_cd
      WHERE d.state_cd IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT state_cd FROM dealers WHERE state_cd IS NOT NULL),
f AS (SELECT a.state_cd, coalesce(s.n, 0) AS claims FROM a LEFT JOIN s ON s.state_cd = a.state_cd)
SELECT state_cd, CAST(claims AS BIGINT) AS claims,
       CAST(CASE WHEN max(claims) OVER () = 0 THEN 0 ELSE floor(claims / max(claims) OVER () * 4) END AS INTEGER) AS shade
FROM f
