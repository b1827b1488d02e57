-- Claims per failed part with share, position and running share.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
c AS (SELECT fail_part_no, count(*) AS claims FROM cur GROUP BY fail_part_no),
s AS (SELECT fail_part_no, claims, claims / sum(claims) OVER () AS share FROM c)
SELECT fail_part_no, CAST(claims AS BIGINT) AS claims, share,
       CAST(row_number() OVER (ORDER BY claims DESC, fail_part_no) AS INTEGER) AS position,
       sum(share) OVER (ORDER BY claims DESC, fail_part_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
FROM s
