-- Descriptive statistics of claim amounts per part family.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
v AS (SELECT p.part_family, CAST(c.claim_amt AS DOUBLE) AS x FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no WHERE c.claim_amt IS NOT NULL)
SELECT part_family, CAST(count(*) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max,
       stddev_samp(x) / sqrt(count(*)) AS sem,
       CASE WHEN var_pop(x) > 0 THEN avg(pow(x - (SELECT avg(x) FROM v v2 WHERE v2.part_family = v.part_family), 3)) / pow(var_pop(x), 1.5) END AS skewness,
       CASE WHEN var_pop(x) > 0 THEN avg(pow(x - (SELECT avg(x) FROM v v2 WHERE v2.part_family = v.part_family), 4)) / pow(var_pop(x), 2) - 3 END AS kurtosis
FROM v GROUP BY part_family
