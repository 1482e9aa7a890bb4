-- One-sided DFT magnitude per window, channel and bin 0 .. 250 of 500 readings.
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
)
SELECT split, activity, subject, channel, b.bin::INTEGER AS bin,
       sqrt(power(sum(v * cos(2 * pi() * b.bin * t / 500)), 2) + power(sum(v * sin(2 * pi() * b.bin * t / 500)), 2)) AS magnitude
FROM v CROSS JOIN range(0, 251) b(bin)
GROUP BY split, activity, subject, channel, b.bin
