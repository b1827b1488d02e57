-- Waterfall of claim cost by part family plus the total.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
f AS (SELECT p.part_family, CAST(coalesce(sum(c.claim_amt), 0) AS DECIMAL(22,2)) AS amount
      FROM cur c JOIN part_catalog p ON p.part_no = c.fail_part_no GROUP BY 1),
s AS (SELECT CAST(row_number() OVER (ORDER BY amount DESC, part_family) AS INTEGER) AS step, part_family, amount,
             CAST(coalesce(sum(amount) OVER (ORDER BY amount DESC, part_family ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(22,2)) AS start
      FROM f)
SELECT step, part_family, amount, start, CAST(start + amount AS DECIMAL(22,2)) AS "end" FROM s
UNION ALL
SELECT CAST(count(*) + 1 AS INTEGER), 'Total', CAST(sum(amount) AS DECIMAL(22,2)), CAST(0 AS DECIMAL(22,2)), CAST(sum(amount) AS DECIMAL(22,2)) FROM f
