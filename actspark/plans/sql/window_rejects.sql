-- Series without a window and why: unknown activity, too short, or a missing reading.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
n AS (SELECT split, activity, subject, count(*) AS n_samples FROM s GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY split, activity, subject ORDER BY row_no, sample_id) - 1 AS pos FROM s
),
b AS (
  SELECT split, activity, subject,
         count(*) FILTER (WHERE pos BETWEEN 100 AND 599 AND (accx IS NULL OR isnan(accx) OR accy IS NULL
                          OR isnan(accy) OR accz IS NULL OR isnan(accz))) AS bad
  FROM r GROUP BY ALL
)
SELECT n.split, n.activity, n.subject, n.n_samples,
       CASE WHEN n.activity NOT IN (SELECT name FROM activity_codes) THEN 'unknown_activity'
            WHEN n.n_samples < 600 THEN 'too_short'
            ELSE 'missing_reading' END AS reason
FROM n JOIN b USING (split, activity, subject)
WHERE n.activity NOT IN (SELECT name FROM activity_codes) OR n.n_samples < 600 OR b.bad > 0
