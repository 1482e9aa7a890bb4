-- One row per distinct sample whose activity is a code name, with its label.
SELECT s.sample_id, s.split, s.activity, c.label, s.subject, s.row_no, s.recorded_at, s.loaded_at,
       s.accx, s.accy, s.accz
FROM (SELECT DISTINCT ON (sample_id) * FROM samples) s JOIN activity_codes c ON s.activity = c.name
