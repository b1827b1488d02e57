-- Claim cost on each claim's first replaced-part row, zero elsewhere.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT c.clm_sk, r.repl_part_no, r.repl_part_qty,
       CAST(CASE WHEN row_number() OVER (PARTITION BY c.clm_sk ORDER BY r.repl_part_no, r.repl_part_qty, r.adj_part_qty) = 1
                 THEN c.claim_amt ELSE 0 END AS DECIMAL(12,2)) AS cost
FROM cur c JOIN replaced_parts r ON r.clm_sk = c.clm_sk
