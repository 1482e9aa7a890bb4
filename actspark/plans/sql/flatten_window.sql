-- Raw windows as time-major vectors x0, y0, z0, x1, ...
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
k AS (SELECT s.*, c.label FROM s JOIN activity_codes c ON s.activity = c.name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY split, activity, subject ORDER BY row_no, sample_id) - 1 AS pos FROM k
),
g AS (
  SELECT split, activity, subject, label, count(*) AS n,
         count(*) FILTER (WHERE pos BETWEEN 100 AND 599 AND (accx IS NULL OR isnan(accx) OR accy IS NULL
                          OR isnan(accy) OR accz IS NULL OR isnan(accz))) AS bad,
         flatten(list([accx, accy, accz] ORDER BY pos) FILTER (WHERE pos BETWEEN 100 AND 599)) AS features
  FROM r GROUP BY split, activity, subject, label
)
SELECT split, activity, subject, label, features FROM g WHERE n >= 600 AND bad = 0
