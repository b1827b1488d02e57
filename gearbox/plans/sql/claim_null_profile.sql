-- NULL count and percent per column of the raw claims.
WITH u AS (UNPIVOT (SELECT
    CAST(clm_sk IS NULL AS INT) AS clm_sk, CAST(clm_version IS NULL AS INT) AS clm_version, CAST(processed_ts IS NULL AS INT) AS processed_ts,
    CAST(clm_no IS NULL AS INT) AS clm_no, CAST(vin_sk IS NULL AS INT) AS vin_sk, CAST(ro_date IS NULL AS INT) AS ro_date,
    CAST(ro_mileage IS NULL AS INT) AS ro_mileage, CAST(dealer_cd IS NULL AS INT) AS dealer_cd, CAST(fail_part_no IS NULL AS INT) AS fail_part_no,
    CAST(camp_sk IS NULL AS INT) AS camp_sk, CAST(subl_01_cd IS NULL AS INT) AS subl_01_cd, CAST(subl_02_cd IS NULL AS INT) AS subl_02_cd,
    CAST(claim_amt IS NULL AS INT) AS claim_amt, CAST(labor_hrs IS NULL AS INT) AS labor_hrs, CAST(complaint_txt IS NULL AS INT) AS complaint_txt,
    CAST(symp_class IS NULL AS INT) AS symp_class FROM claims) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, CAST(sum(missing) AS BIGINT) AS nulls, 100.0 * sum(missing) / count(*) AS pct FROM u GROUP BY 1
