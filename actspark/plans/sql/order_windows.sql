-- Listing position of each window per split: activity name, then file name as text.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
k AS (SELECT s.* FROM s JOIN activity_codes c ON s.activity = c.name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY split, activity, subject ORDER BY row_no, sample_id) - 1 AS pos FROM k
),
w AS (
  SELECT split, activity, subject FROM r GROUP BY ALL
  HAVING count(*) >= 600 AND count(*) FILTER (WHERE pos BETWEEN 100 AND 599 AND (accx IS NULL OR isnan(accx)
         OR accy IS NULL OR isnan(accy) OR accz IS NULL OR isnan(accz))) = 0
)
SELECT split,
       row_number() OVER (PARTITION BY split ORDER BY activity,
                          ('Subject_' || subject::VARCHAR || '.csv')) AS position,
       activity, subject
FROM w
