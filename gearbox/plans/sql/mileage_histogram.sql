-- Claims per 10,000-mile band, every band 0..30.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
m AS (SELECT CAST(floor(ro_mileage / 10000) AS INTEGER) AS bin FROM cur WHERE ro_mileage BETWEEN 0 AND 300000),
c AS (SELECT bin, count(*) AS n FROM m GROUP BY bin),
t AS (SELECT count(*) AS tot FROM m)
SELECT CAST(b.bin AS INTEGER) AS bin, CAST(b.bin * 10000 AS INTEGER) AS lower, CAST(b.bin * 10000 + 10000 AS INTEGER) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS claims, coalesce(c.n, 0) / (t.tot * 10000.0) AS density
FROM (SELECT unnest(range(0, 31)) AS bin) b LEFT JOIN c ON c.bin = b.bin, t
