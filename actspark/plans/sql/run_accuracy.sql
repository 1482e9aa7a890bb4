-- Share of correct stored predictions per run.
WITH p AS (SELECT DISTINCT ON (score_id) * FROM scored_windows)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM p GROUP BY run_id
