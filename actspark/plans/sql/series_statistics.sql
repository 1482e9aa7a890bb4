-- Eight statistics of every whole series and channel over its finite readings.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
r AS (
  SELECT split, activity, subject, row_no, sample_id, ch.channel,
         CASE ch.channel WHEN 'x' THEN accx WHEN 'y' THEN accy ELSE accz END AS raw
  FROM s CROSS JOIN (VALUES ('x'), ('y'), ('z')) ch(channel)
),
v AS (SELECT *, CASE WHEN isfinite(raw) THEN raw END AS v FROM r),
l AS (
  SELECT *, lag(v) OVER (PARTITION BY split, activity, subject, channel, v IS NULL ORDER BY row_no, sample_id) AS prev FROM v
)
SELECT split, activity, subject, channel, count(v) AS n,
       avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.5) AS median, sum(v * v) AS energy,
       CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE prev IS NOT NULL AND sign(prev) <> sign(v)) END AS crossings,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM l GROUP BY split, activity, subject, channel
