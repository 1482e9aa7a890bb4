-- Euclidean norm of the three readings of every distinct sample.
SELECT sample_id, subject, activity, sqrt(accx * accx + accy * accy + accz * accz) AS magnitude
FROM (SELECT DISTINCT ON (sample_id) * FROM samples)
