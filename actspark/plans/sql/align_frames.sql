-- The five raw files of a split lined up by frame number.
WITH sl AS (
  SELECT DISTINCT ON (line_id) * FROM signal_lines
  WHERE length(regexp_replace(text, '^\s+|\s+$', '', 'g')) > 0
),
f AS (
  SELECT split, replace(axis, 'total_acc_', 'axis_') AS kind,
         row_number() OVER (PARTITION BY split, axis ORDER BY line_no, line_id) AS frame_no,
         CAST(string_split_regex(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\s+') AS DOUBLE[]) AS readings,
         NULL::BIGINT AS value
  FROM sl
),
ml AS (
  SELECT DISTINCT ON (line_id) * FROM meta_lines
  WHERE length(regexp_replace(text, '^\s+|\s+$', '', 'g')) > 0
),
m AS (
  SELECT split, file AS kind, row_number() OVER (PARTITION BY split, file ORDER BY line_no, line_id) AS frame_no,
         NULL::DOUBLE[] AS readings, CAST(regexp_replace(text, '^\s+|\s+$', '', 'g') AS BIGINT) AS value
  FROM ml
),
u AS (SELECT * FROM f UNION ALL SELECT * FROM m),
a AS (
  SELECT split, frame_no,
         max(value) FILTER (WHERE kind = 'subject') AS subject,
         max(value) FILTER (WHERE kind = 'y')::INTEGER AS label,
         first(readings) FILTER (WHERE kind = 'axis_x') AS accx,
         first(readings) FILTER (WHERE kind = 'axis_y') AS accy,
         first(readings) FILTER (WHERE kind = 'axis_z') AS accz
  FROM u GROUP BY split, frame_no
)
SELECT *, subject IS NOT NULL AND label IS NOT NULL AND accx IS NOT NULL AND accy IS NOT NULL
          AND accz IS NOT NULL AS complete
FROM a
