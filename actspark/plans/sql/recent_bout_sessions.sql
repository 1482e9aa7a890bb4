-- Bouts of samples loaded within an hour of their device time: gaps over 10 seconds split them.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples WHERE loaded_at <= recorded_at + INTERVAL 1 HOUR),
g AS (
  SELECT *, CASE WHEN lag(recorded_at) OVER w IS NULL
                   OR recorded_at - lag(recorded_at) OVER w > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS new_bout
  FROM s WINDOW w AS (PARTITION BY split, activity, subject ORDER BY recorded_at, sample_id)
),
b AS (
  SELECT *, sum(new_bout) OVER (PARTITION BY split, activity, subject ORDER BY recorded_at, sample_id
                                ROWS UNBOUNDED PRECEDING) AS bout_no
  FROM g
)
SELECT split, activity, subject, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_samples
FROM b GROUP BY split, activity, subject, bout_no
