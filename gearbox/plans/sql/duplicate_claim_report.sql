-- Claim transactions received more than once.
SELECT clm_sk, clm_version, CAST(count(*) AS BIGINT) AS copies, min(processed_ts) AS first_processed_ts
FROM claims GROUP BY 1, 2 HAVING count(*) > 1
