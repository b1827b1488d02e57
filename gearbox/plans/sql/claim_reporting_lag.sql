-- Reporting lag from repair to first receipt, summarised per repair month.
WITH c AS (SELECT clm_sk, min(ro_date) AS ro_date, min(processed_ts) AS first_ts FROM claims GROUP BY 1),
d AS (SELECT strftime(ro_date, '%Y-%m') AS ro_month, CAST(timezone('UTC', first_ts) AS DATE) - ro_date AS lag FROM c)
SELECT ro_month, CAST(count(*) AS BIGINT) AS claims, CAST(median(lag) AS DOUBLE) AS median_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
       avg(CASE WHEN lag <= 30 THEN 1.0 ELSE 0.0 END) AS within_30d,
       avg(CASE WHEN lag <= 60 THEN 1.0 ELSE 0.0 END) AS within_60d,
       avg(CASE WHEN lag <= 90 THEN 1.0 ELSE 0.0 END) AS within_90d
FROM d GROUP BY 1
