-- Eight statistics per window and channel.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
k AS (SELECT s.*, c.label FROM s JOIN activity_codes c ON s.activity = c.name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY split, activity, subject ORDER BY row_no, sample_id) - 1 AS pos FROM k
),
w AS (
  SELECT split, activity, subject FROM r GROUP BY ALL
  HAVING count(*) >= 600 AND count(*) FILTER (WHERE pos BETWEEN 100 AND 599 AND (accx IS NULL OR isnan(accx)
         OR accy IS NULL OR isnan(accy) OR accz IS NULL OR isnan(accz))) = 0
),
v AS (
  SELECT r.split, r.activity, r.subject, r.pos, ch.channel,
         CASE ch.channel WHEN 'x' THEN r.accx WHEN 'y' THEN r.accy ELSE r.accz END AS v
  FROM r JOIN w USING (split, activity, subject)
  CROSS JOIN (VALUES ('x'), ('y'), ('z')) ch(channel)
  WHERE r.pos BETWEEN 100 AND 599
),
l AS (
  SELECT *, lag(v) OVER (PARTITION BY split, activity, subject, channel ORDER BY pos) AS prev FROM v
)
SELECT split, activity, subject, channel,
       avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.5) AS median, sum(v * v) AS energy,
       count(*) FILTER (WHERE prev IS NOT NULL AND sign(prev) <> sign(v))::BIGINT AS crossings,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM l GROUP BY split, activity, subject, channel
