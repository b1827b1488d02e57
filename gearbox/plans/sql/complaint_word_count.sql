-- Word frequencies of current complaints without stop words, ranked.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
w AS (SELECT unnest(regexp_extract_all(lower(complaint_txt), '[\p{L}\p{Nd}]+')) AS word FROM cur WHERE complaint_txt IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w
      WHERE word NOT IN ('the', 'a', 'an', 'and', 'or', 'is', 'at', 'on', 'in', 'of', 'to', 'for', 'with', 'when', 'after', 'it') GROUP BY 1)
SELECT word, CAST(n AS BIGINT) AS n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM c
