-- Numbered frames per split and axis: distinct non-blank lines numbered by line_no.
WITH l AS (
  SELECT DISTINCT ON (line_id) * FROM signal_lines
  WHERE length(regexp_replace(text, '^\s+|\s+$', '', 'g')) > 0
)
SELECT split, replace(axis, 'total_acc_', '') AS channel,
       row_number() OVER (PARTITION BY split, axis ORDER BY line_no, line_id) AS frame_no,
       CAST(string_split_regex(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\s+') AS DOUBLE[]) AS readings
FROM l
