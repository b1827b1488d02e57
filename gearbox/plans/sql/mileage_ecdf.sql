-- Empirical distribution of repair mileage per part family with a 95% band.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
v AS (SELECT p.part_family, c.ro_mileage AS mileage FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no
      WHERE c.ro_mileage IS NOT NULL AND c.ro_mileage <= 300000),
c AS (SELECT part_family, mileage, count(*) AS k FROM v GROUP BY 1, 2),
e AS (SELECT *, sum(k) OVER (PARTITION BY part_family ORDER BY mileage) / sum(k) OVER (PARTITION BY part_family) AS ecdf,
             sqrt(ln(2 / 0.05) / (2 * sum(k) OVER (PARTITION BY part_family))) AS eps FROM c)
SELECT part_family, CAST(mileage AS INTEGER) AS mileage, ecdf, greatest(ecdf - eps, 0) AS lower, least(ecdf + eps, 1) AS upper FROM e
