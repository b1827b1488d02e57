-- Smoothed TF-IDF per complaint and word, L2-normalised per document.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY clm_sk ORDER BY clm_version DESC) AS rn FROM claims) WHERE rn = 1),
d AS (SELECT clm_sk, complaint_txt FROM cur WHERE complaint_txt IS NOT NULL),
tf AS (SELECT clm_sk, word, count(*) AS tf FROM (SELECT clm_sk, unnest(regexp_extract_all(lower(complaint_txt), '[\p{L}\p{Nd}]+')) AS word FROM d) GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1),
w AS (SELECT tf.clm_sk, tf.word, tf.tf, tf.tf * (ln((1 + (SELECT count(*) FROM d)) / (1 + df.df)) + 1) AS raw FROM tf JOIN df USING (word))
SELECT clm_sk, word, CAST(tf AS INTEGER) AS tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY clm_sk)) AS weight FROM w
