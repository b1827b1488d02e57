-- Share of claim cost from campaigns per model year and model.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1)
SELECT v.mdl_yr, upper(trim(v.mdl_nm)) AS mdl_nm,
       CAST(coalesce(sum(c.claim_amt), 0) AS DECIMAL(22,2)) AS total_amt,
       CAST(coalesce(sum(c.claim_amt) FILTER (WHERE c.camp_sk > 0), 0) AS DECIMAL(22,2)) AS campaign_amt,
       CASE WHEN coalesce(sum(c.claim_amt), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(c.claim_amt) FILTER (WHERE c.camp_sk > 0), 0) AS DOUBLE) / CAST(sum(c.claim_amt) AS DOUBLE) END AS campaign_share
FROM cur c JOIN vehicles v ON v.vin_sk = c.vin_sk
GROUP BY 1, 2
