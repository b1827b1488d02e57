-- Class by model counts with All margins and row shares.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
j AS (SELECT c.symp_class, upper(trim(v.mdl_nm)) AS mdl_nm FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk WHERE c.symp_class IS NOT NULL),
cells AS (
    SELECT symp_class, mdl_nm, count(*) AS n FROM j GROUP BY 1, 2
    UNION ALL SELECT symp_class, 'All', count(*) FROM j GROUP BY 1
    UNION ALL SELECT 'All', mdl_nm, count(*) FROM j GROUP BY 2
    UNION ALL SELECT 'All', 'All', count(*) FROM j
)
SELECT c.symp_class, c.mdl_nm, CAST(c.n AS BIGINT) AS n, c.n / t.n AS row_share
FROM cells c JOIN cells t ON t.symp_class = c.symp_class AND t.mdl_nm = 'All'
