-- Share of each state's claims handled by its three busiest dealers.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
d AS (SELECT d.state_cd, c.dealer_cd, count(*) AS n FROM cur c JOIN dealers d ON d.dealer_cd = c.dealer_cd
      WHERE d.state_cd IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY state_cd ORDER BY n DESC, dealer_cd) AS rk FROM d)
SELECT state_cd, CAST(sum(n) AS BIGINT) AS claims, CAST(sum(n) FILTER (WHERE rk <= 3) AS BIGINT) AS top3_claims,
       sum(n) FILTER (WHERE rk <= 3) / sum(n) AS top3_share
FROM r GROUP BY state_cd
