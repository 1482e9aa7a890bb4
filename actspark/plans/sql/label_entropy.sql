-- Entropy (base 2) of window labels per split.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
k AS (SELECT s.*, c.label FROM s JOIN activity_codes c ON s.activity = c.name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY split, activity, subject ORDER BY row_no, sample_id) - 1 AS pos FROM k
),
w AS (
  SELECT split, activity, subject, label FROM r GROUP BY ALL
  HAVING count(*) >= 600 AND count(*) FILTER (WHERE pos BETWEEN 100 AND 599 AND (accx IS NULL OR isnan(accx)
         OR accy IS NULL OR isnan(accy) OR accz IS NULL OR isnan(accz))) = 0
),
c AS (SELECT split, label, count(*) AS n FROM w GROUP BY ALL),
t AS (SELECT split, sum(n) AS total FROM c GROUP BY split)
SELECT split, total::BIGINT AS n_windows, 0.0 - sum((n / total) * log2(n / total)) AS entropy
FROM c JOIN t USING (split) GROUP BY split, total
