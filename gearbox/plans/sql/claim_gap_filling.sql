-- Current claims with gaps filled from their part family's mean, median and commonest value.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
c AS (SELECT cur.*, p.part_family FROM cur LEFT JOIN part_catalog p ON p.part_no = cur.fail_part_no),
g AS (SELECT part_family, avg(CAST(claim_amt AS DOUBLE)) AS amt, median(labor_hrs) AS hrs FROM c GROUP BY 1),
m AS (SELECT part_family, symp_class FROM (SELECT part_family, symp_class, row_number() OVER (PARTITION BY part_family ORDER BY count(*) DESC, symp_class) AS r
      FROM c WHERE symp_class IS NOT NULL GROUP BY 1, 2) WHERE r = 1)
SELECT c.clm_sk, c.part_family, coalesce(CAST(c.claim_amt AS DOUBLE), g.amt) AS claim_amt, coalesce(c.labor_hrs, g.hrs) AS labor_hrs,
       coalesce(c.symp_class, m.symp_class) AS symp_class, c.claim_amt IS NULL AS amt_was_missing,
       c.labor_hrs IS NULL AS hrs_was_missing, c.symp_class IS NULL AS class_was_missing
FROM c LEFT JOIN g ON g.part_family IS NOT DISTINCT FROM c.part_family LEFT JOIN m ON m.part_family IS NOT DISTINCT FROM c.part_family
