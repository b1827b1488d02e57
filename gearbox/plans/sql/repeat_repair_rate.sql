-- Repeat repairs: claims followed within 90 days by another claim on the same vehicle and part;
-- claims of the last 90 days don't count yet.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
n AS (SELECT dealer_cd, ro_date, coalesce(lead(ro_date) OVER (PARTITION BY vin_sk, fail_part_no ORDER BY ro_date, clm_sk) - ro_date <= 90, false) AS rep FROM cur)
SELECT dealer_cd, CAST(count(*) AS BIGINT) AS claims, CAST(count(*) FILTER (WHERE rep) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE rep) / count(*) AS repeat_rate
FROM n WHERE ro_date <= (SELECT max(ro_date) - 90 FROM cur) GROUP BY 1
