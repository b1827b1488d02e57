-- Lexicon sentiment of English feed messages summarised per component.
WITH v AS (SELECT payload, coalesce(json_valid(payload), false) AS valid FROM complaint_feed),
p AS (SELECT json_extract_string(payload, '$.text') AS text, json_extract_string(payload, '$.lang') AS lang,
             json_extract_string(payload, '$.component') AS component
      FROM v WHERE valid AND json_type(CASE WHEN valid THEN payload END) = 'OBJECT'),
s AS (SELECT coalesce(component, 'UNKNOWN') AS component,
             list_sum([CASE WHEN w IN ('great', 'fixed', 'good', 'thanks', 'happy') THEN 1
                            WHEN w IN ('worst', 'never', 'lawsuit', 'fire', 'stall', 'broken', 'refund', 'waiting') THEN -1 ELSE 0 END
                       FOR w IN regexp_extract_all(lower(text), '\p{L}+')]) AS score
      FROM p WHERE text IS NOT NULL AND lang = 'en')
SELECT component, CAST(count(*) AS BIGINT) AS messages, avg(coalesce(score, 0)) AS mean_score,
       avg(CASE WHEN coalesce(score, 0) < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM s GROUP BY 1
