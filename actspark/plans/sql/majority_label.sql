-- Most frequent label of each subject's frames; the smallest label wins a tie.
WITH l AS (
  SELECT DISTINCT ON (line_id) * FROM meta_lines
  WHERE length(regexp_replace(text, '^\s+|\s+$', '', 'g')) > 0
),
n AS (
  SELECT split, file, row_number() OVER (PARTITION BY split, file ORDER BY line_no, line_id) AS frame_no,
         CAST(regexp_replace(text, '^\s+|\s+$', '', 'g') AS BIGINT) AS value
  FROM l
),
fm AS (
  SELECT s.split, s.frame_no, s.value AS subject, y.value::INTEGER AS label
  FROM n s JOIN n y ON s.split = y.split AND s.frame_no = y.frame_no AND s.file = 'subject' AND y.file = 'y'
)
,
c AS (SELECT split, subject, label, count(*) AS n FROM fm GROUP BY ALL)
SELECT split, subject, arg_min(label, (-n, label)) AS label, sum(n)::BIGINT AS n_frames, max(n) AS n_label
FROM c GROUP BY split, subject
