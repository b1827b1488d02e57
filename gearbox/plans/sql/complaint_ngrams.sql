-- Two- and three-word phrases, counted once per document.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
d AS (SELECT clm_sk, regexp_extract_all(lower(complaint_txt), '[\p{L}\p{Nd}]+') AS w FROM cur WHERE complaint_txt IS NOT NULL),
g AS (SELECT DISTINCT clm_sk, array_to_string(w[i:i + k - 1], ' ') AS ngram, k AS n
      FROM d, (SELECT unnest([2, 3]) AS k) ks, LATERAL (SELECT unnest(range(1, len(w) - k + 2)) AS i) r
      WHERE len(w) >= k)
SELECT ngram, CAST(n AS INTEGER) AS n, CAST(count(*) AS BIGINT) AS docs FROM g GROUP BY 1, 2
