-- Rows, distinct samples, samples with a null or NaN reading, and time span per series.
WITH p AS (
  SELECT split, activity, subject, sample_id, count(*) AS rows_,
         max(CASE WHEN accx IS NULL OR accy IS NULL OR accz IS NULL THEN 1 ELSE 0 END) AS has_null,
         max(CASE WHEN coalesce(isnan(accx), false) OR coalesce(isnan(accy), false) OR coalesce(isnan(accz), false)
                  THEN 1 ELSE 0 END) AS has_nan,
         min(recorded_at) AS first_at, max(recorded_at) AS last_at
  FROM samples GROUP BY ALL
)
SELECT split, activity, subject, sum(rows_)::BIGINT AS n_rows, count(*) AS n_distinct,
       sum(has_null)::BIGINT AS n_null, sum(has_nan)::BIGINT AS n_nan,
       activity IN (SELECT name FROM activity_codes) AS known, min(first_at) AS first_at, max(last_at) AS last_at
FROM p GROUP BY split, activity, subject
