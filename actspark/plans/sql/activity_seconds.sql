-- Samples and mean magnitude per series and 10-second device-time window, counting a
-- sample only if loaded at most 10 minutes after its window ends.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
w AS (
  SELECT *, to_timestamp(floor(epoch_us(recorded_at) / 10000000) * 10) AS window_start,
         sqrt(accx * accx + accy * accy + accz * accz) AS mag
  FROM s
)
SELECT split, activity, subject, window_start, count(*) AS n_samples,
       avg(mag) FILTER (WHERE mag IS NOT NULL AND NOT isnan(mag)) AS mean_magnitude
FROM w WHERE loaded_at <= window_start + INTERVAL 10 SECOND + INTERVAL 10 MINUTE
GROUP BY split, activity, subject, window_start
