-- Word counts over all parsed feed texts (letters and apostrophes), stop words removed.
WITH v AS (SELECT payload, coalesce(json_valid(payload), false) AS valid FROM complaint_feed),
p AS (SELECT json_extract_string(payload, '$.text') AS text FROM v WHERE valid AND json_type(CASE WHEN valid THEN payload END) = 'OBJECT'),
w AS (SELECT unnest(regexp_extract_all(lower(text), '[\p{L}'']+')) AS word FROM p WHERE text IS NOT NULL)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w
WHERE word NOT IN ('the', 'a', 'an', 'and', 'or', 'is', 'at', 'for', 'my', 'to', 'of', 'in', 'on', 'not', 'no') GROUP BY 1
