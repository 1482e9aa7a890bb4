-- Dense confusion counts per run over the union of its labels and predictions.
WITH p AS (SELECT DISTINCT ON (score_id) * FROM scored_windows),
c AS (SELECT run_id, label AS class FROM p UNION SELECT run_id, prediction FROM p),
n AS (SELECT run_id, label, prediction, count(*) AS n FROM p GROUP BY ALL)
SELECT a.run_id, a.class AS label, b.class AS prediction, coalesce(n.n, 0) AS n
FROM c a JOIN c b ON a.run_id = b.run_id
LEFT JOIN n ON n.run_id = a.run_id AND n.label = a.class AND n.prediction = b.class
