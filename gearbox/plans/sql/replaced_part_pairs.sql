-- Pairs of parts replaced on the same claim.
WITH d AS (SELECT DISTINCT clm_sk, repl_part_no FROM replaced_parts)
SELECT a.repl_part_no AS part_a, b.repl_part_no AS part_b, CAST(count(*) AS BIGINT) AS claims
FROM d a JOIN d b ON a.clm_sk = b.clm_sk AND a.repl_part_no < b.repl_part_no GROUP BY 1, 2
