-- Series, samples and mean series length per split and known activity.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
k AS (SELECT s.*, c.label FROM s JOIN activity_codes c ON s.activity = c.name)
SELECT split, activity, label, count(DISTINCT subject) AS n_series, count(*) AS n_samples,
       count(*) / count(DISTINCT subject) AS mean_len
FROM k GROUP BY split, activity, label
