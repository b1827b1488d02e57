-- Typed complaints from every feed payload that is a JSON object.
WITH v AS (SELECT msg_id, payload, coalesce(json_valid(payload), false) AS valid FROM complaint_feed)
SELECT msg_id, timezone('UTC', CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ)) AS created_at,
       json_extract_string(payload, '$.state') AS state, json_extract_string(payload, '$.make') AS make,
       json_extract_string(payload, '$.model') AS model, TRY_CAST(json_extract(payload, '$.year') AS INTEGER) AS year,
       json_extract_string(payload, '$.component') AS component, json_extract_string(payload, '$.lang') AS lang,
       json_extract_string(payload, '$.text') AS text
FROM v WHERE valid AND json_type(CASE WHEN valid THEN payload END) = 'OBJECT'
