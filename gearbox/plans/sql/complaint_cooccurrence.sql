-- Documents containing both words, for every pair of distinct words.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
w AS (SELECT DISTINCT clm_sk, unnest(regexp_extract_all(lower(complaint_txt), '[\p{L}\p{Nd}]+')) AS word FROM cur WHERE complaint_txt IS NOT NULL)
SELECT a.word AS word_a, b.word AS word_b, CAST(count(*) AS BIGINT) AS docs FROM w a JOIN w b ON a.clm_sk = b.clm_sk AND a.word < b.word GROUP BY 1, 2
