-- Chain-ladder estimate of each repair month's claims, from those received by June 2017.
WITH f AS (SELECT ro_date, processed_ts AT TIME ZONE 'UTC' AS p FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version) AS r FROM claims) WHERE r = 1),
k AS (SELECT year(ro_date) * 12 + month(ro_date) - 1 AS m, year(p) * 12 + month(p) - 1 AS q, 2017 * 12 + 5 AS z FROM f),
c AS (SELECT m, greatest(q - m, 0) AS delay, q <= z AS known, z FROM k WHERE m <= z),
ms AS (SELECT unnest(range((SELECT min(m) FROM c), 2017 * 12 + 6)) AS m),
g AS (SELECT d.d, count(*) FILTER (WHERE known AND delay <= d.d) AS a, count(*) FILTER (WHERE known AND delay <= d.d - 1) AS b
      FROM (SELECT 2017 * 12 + 5 - m AS d FROM ms WHERE m < 2017 * 12 + 5) d JOIN c ON c.m <= c.z - d.d GROUP BY 1),
x AS (SELECT ms.m, product(CASE WHEN b = 0 THEN 1 ELSE a / b END) AS f FROM ms JOIN g ON g.d > 2017 * 12 + 5 - ms.m GROUP BY 1)
SELECT make_date(CAST(ms.m // 12 AS INT), CAST(ms.m % 12 + 1 AS INT), 1) AS ro_month, count(*) FILTER (WHERE known) AS received,
       count(*) FILTER (WHERE known) * coalesce(any_value(x.f), 1) AS expected_total, count(c.m) AS received_total
FROM ms LEFT JOIN c ON c.m = ms.m LEFT JOIN x ON x.m = ms.m GROUP BY ms.m
