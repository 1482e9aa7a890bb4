-- The 30-value feature vector of every window: eight statistics per channel
-- (x, y, z), then spectral energy and dominant bin per channel.
WITH st AS (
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
),
sp AS (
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
  SELECT r.split, r.activity, r.subject, r.pos - 100 AS t, ch.channel,
         CASE ch.channel WHEN 'x' THEN r.accx WHEN 'y' THEN r.accy ELSE r.accz END AS v
  FROM r JOIN w USING (split, activity, subject)
  CROSS JOIN (VALUES ('x'), ('y'), ('z')) ch(channel)
  WHERE r.pos BETWEEN 100 AND 599
),
p AS (
  SELECT split, activity, subject, channel, b.bin,
         power(sum(v * cos(2 * pi() * b.bin * t / 500)), 2) + power(sum(v * sin(2 * pi() * b.bin * t / 500)), 2) AS power
  FROM v CROSS JOIN range(0, 251) b(bin)
  GROUP BY split, activity, subject, channel, b.bin
),
e AS (
  SELECT split, activity, subject, channel, sum(power) AS spectral_energy,
         max(power) FILTER (WHERE bin >= 1) AS best
  FROM p GROUP BY ALL
)
SELECT e.split, e.activity, e.subject, e.channel, e.spectral_energy,
       min(p.bin) FILTER (WHERE p.bin >= 1 AND p.power >= e.best - 1e-12 * e.spectral_energy)::INTEGER AS dominant_bin
FROM e JOIN p USING (split, activity, subject, channel)
GROUP BY e.split, e.activity, e.subject, e.channel, e.spectral_energy
),
k AS (SELECT DISTINCT split, activity, subject, c.label FROM samples s JOIN activity_codes c ON s.activity = c.name),
a AS (
  SELECT split, activity, subject,
         flatten(list([mean, std, min, max, median, energy, crossings::DOUBLE, iqr] ORDER BY channel)) AS stat
  FROM st GROUP BY ALL
),
b AS (
  SELECT split, activity, subject,
         flatten(list([spectral_energy, dominant_bin::DOUBLE] ORDER BY channel)) AS spec
  FROM sp GROUP BY ALL
)
SELECT a.split, a.activity, a.subject, k.label, list_concat(a.stat, b.spec) AS features
FROM a JOIN b USING (split, activity, subject) JOIN k USING (split, activity, subject)
