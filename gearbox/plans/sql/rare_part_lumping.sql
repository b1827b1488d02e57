-- Claims per failed part with parts under 100 claims lumped into Other.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
c AS (SELECT fail_part_no, count(*) AS n FROM cur GROUP BY 1),
g AS (SELECT CASE WHEN n < 100 THEN 'Other' ELSE fail_part_no END AS part_group, sum(n) AS claims FROM c GROUP BY 1)
SELECT part_group, CAST(claims AS BIGINT) AS claims, claims / sum(claims) OVER () AS share FROM g
