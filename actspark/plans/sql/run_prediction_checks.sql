-- Per run found in run_configs or scored_windows: rows, repeats, foreign predictions, usability.
WITH per AS (
  SELECT run_id, score_id, count(*) AS rows_, first(prediction) AS prediction FROM scored_windows GROUP BY ALL
),
r AS (
  SELECT run_id, sum(rows_) AS n_rows, sum(rows_) - count(*) AS n_repeated,
         count(*) FILTER (WHERE prediction NOT IN (SELECT label FROM activity_codes)) AS n_foreign
  FROM per GROUP BY run_id
),
ids AS (SELECT run_id FROM run_configs UNION SELECT run_id FROM r)
SELECT ids.run_id, coalesce(r.n_rows, 0)::BIGINT AS n_rows, coalesce(r.n_repeated, 0)::BIGINT AS n_repeated,
       coalesce(r.n_foreign, 0)::BIGINT AS n_foreign,
       ids.run_id IN (SELECT run_id FROM run_configs) AS known,
       ids.run_id IN (SELECT run_id FROM run_configs) AND coalesce(r.n_rows, 0) > 0 AS usable
FROM ids LEFT JOIN r USING (run_id)
