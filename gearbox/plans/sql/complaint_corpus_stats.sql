-- Documents, characters, words and lines per symptom class.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT coalesce(symp_class, 'UNLABELLED') AS symp_class, CAST(count(*) AS BIGINT) AS docs,
       CAST(sum(length(complaint_txt)) AS BIGINT) AS chars,
       CAST(sum(len(regexp_extract_all(complaint_txt, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS BIGINT) AS words,
       CAST(sum(len(string_split(complaint_txt, chr(10)))) AS BIGINT) AS lines
FROM cur WHERE complaint_txt IS NOT NULL GROUP BY 1
