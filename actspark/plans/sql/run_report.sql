-- Per-run report: class rows by ascending class, then accuracy, macro avg and weighted avg.
WITH p AS (SELECT DISTINCT ON (score_id) * FROM scored_windows),
c AS (SELECT run_id, label AS class FROM p UNION SELECT run_id, prediction FROM p),
s AS (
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
)
SELECT s.run_id, row_number() OVER (PARTITION BY s.run_id ORDER BY s.class)::INTEGER AS position,
       CASE WHEN count(a.name) OVER (PARTITION BY s.run_id) = count(*) OVER (PARTITION BY s.run_id)
            THEN a.name ELSE s.class::VARCHAR END AS name,
       precision, recall, f1, support
FROM s LEFT JOIN activity_codes a ON a.label = s.class
UNION ALL
SELECT run_id, (count(*) + 1)::INTEGER, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM s GROUP BY run_id
UNION ALL
SELECT run_id, (count(*) + 2)::INTEGER, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM s GROUP BY run_id
UNION ALL
SELECT run_id, (count(*) + 3)::INTEGER, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support) FROM s GROUP BY run_id
