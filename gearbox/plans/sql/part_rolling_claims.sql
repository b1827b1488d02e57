-- Trailing 30-day claims and amount per failed part on each repair day.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
d AS (SELECT fail_part_no, ro_date, count(*) AS n, coalesce(sum(claim_amt), 0) AS amt FROM cur GROUP BY 1, 2)
SELECT a.fail_part_no, a.ro_date, CAST(a.n AS BIGINT) AS claims_day, CAST(sum(b.n) AS BIGINT) AS claims_30d,
       CAST(sum(b.amt) AS DECIMAL(22,2)) AS amt_30d
FROM d a JOIN d b ON b.fail_part_no = a.fail_part_no AND b.ro_date BETWEEN a.ro_date - 29 AND a.ro_date
GROUP BY a.fail_part_no, a.ro_date, a.n
