-- Data-quality rules over the complaint feed, one row per rule.
WITH v AS (SELECT payload, coalesce(json_valid(payload), false) AS valid FROM complaint_feed),
p AS (SELECT valid AND json_type(CASE WHEN valid THEN payload END) = 'OBJECT' AS ok,
             json_keys(CASE WHEN valid THEN payload END) AS keys,
             TRY_CAST(CASE WHEN valid THEN payload END ->> '$.year' AS INTEGER) AS year,
             CASE WHEN valid THEN payload END ->> '$.make' AS make FROM v),
r AS (
  SELECT 'parses' AS rule, count(*) AS checked, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS failed FROM p
  UNION ALL
  SELECT 'has_columns', count(*), count(*) FILTER (WHERE NOT list_has_all(keys, ['created_at', 'text', 'lang', 'make', 'model', 'year'])) FROM p WHERE ok
  UNION ALL
  SELECT 'year_range', count(*), count(*) FILTER (WHERE NOT coalesce(year BETWEEN 2009 AND 2023, false)) FROM p WHERE ok
  UNION ALL
  SELECT 'make_in_set', count(*), count(*) FILTER (WHERE NOT coalesce(make IN ('ORVANT', 'KESTRALE', 'MIREXA', 'TOLVANE', 'BRANDT-OKA'), false)) FROM p WHERE ok
)
SELECT rule, CAST(checked AS BIGINT) AS checked, CAST(failed AS BIGINT) AS failed, failed = 0 AS passed FROM r
