-- Missing count, distinct values, lengths and commonest value of each string column of the raw claims.
WITH u AS (
SELECT 'clm_no' AS column_name, clm_no AS v FROM claims
  UNION ALL SELECT 'dealer_cd' AS column_name, dealer_cd AS v FROM claims
  UNION ALL SELECT 'fail_part_no' AS column_name, fail_part_no AS v FROM claims
  UNION ALL SELECT 'subl_01_cd' AS column_name, subl_01_cd AS v FROM claims
  UNION ALL SELECT 'subl_02_cd' AS column_name, subl_02_cd AS v FROM claims
  UNION ALL SELECT 'complaint_txt' AS column_name, complaint_txt AS v FROM claims
  UNION ALL SELECT 'symp_class' AS column_name, symp_class AS v FROM claims),
c AS (SELECT column_name, v, count(*) AS cnt FROM u GROUP BY 1, 2),
t AS (SELECT column_name, arg_min(v, (-cnt, v)) AS top_value, max(cnt) AS top_count FROM c WHERE v IS NOT NULL GROUP BY 1)
SELECT c.column_name, CAST(coalesce(sum(cnt) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE v IS NOT NULL) AS BIGINT) AS n_distinct,
       CAST(min(length(v)) AS INTEGER) AS min_len, CAST(max(length(v)) AS INTEGER) AS max_len,
       any_value(t.top_value) AS top_value, CAST(any_value(t.top_count) AS BIGINT) AS top_count
FROM c LEFT JOIN t USING (column_name) GROUP BY c.column_name
