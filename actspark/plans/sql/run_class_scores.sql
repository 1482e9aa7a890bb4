-- Per run and class: true positives, predicted and true counts, precision, recall and F1.
WITH p AS (SELECT DISTINCT ON (score_id) * FROM scored_windows),
c AS (SELECT run_id, label AS class FROM p UNION SELECT run_id, prediction FROM p)
SELECT c.run_id, c.class,
       count(*) FILTER (WHERE p.label = c.class AND p.prediction = c.class) AS tp,
       count(*) FILTER (WHERE p.prediction = c.class) AS predicted,
       count(*) FILTER (WHERE p.label = c.class) AS support,
       coalesce(count(*) FILTER (WHERE p.label = c.class AND p.prediction = c.class)
                / nullif(count(*) FILTER (WHERE p.prediction = c.class), 0), 0.0) AS precision,
       coalesce(count(*) FILTER (WHERE p.label = c.class AND p.prediction = c.class)
                / nullif(count(*) FILTER (WHERE p.label = c.class), 0), 0.0) AS recall,
       coalesce(2 * count(*) FILTER (WHERE p.label = c.class AND p.prediction = c.class)
                / nullif(count(*) FILTER (WHERE p.prediction = c.class) + count(*) FILTER (WHERE p.label = c.class), 0),
                0.0) AS f1
FROM c JOIN p ON p.run_id = c.run_id GROUP BY c.run_id, c.class
