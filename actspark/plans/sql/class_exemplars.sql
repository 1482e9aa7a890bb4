-- First 500 samples of the Train series with the least file name, per activity.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples WHERE split = 'Train'),
k AS (SELECT s.*, c.label FROM s JOIN activity_codes c ON s.activity = c.name),
f AS (
  SELECT activity, arg_min(subject, 'Subject_' || subject::VARCHAR || '.csv') AS subject
  FROM (SELECT DISTINCT activity, subject FROM k) GROUP BY activity
),
r AS (
  SELECT k.*, row_number() OVER (PARTITION BY k.activity ORDER BY row_no, sample_id) - 1 AS t
  FROM k JOIN f USING (activity, subject)
)
SELECT activity, label, subject, t, accx, accy, accz FROM r WHERE t < 500
