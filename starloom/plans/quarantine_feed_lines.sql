-- Rejected feed lines with reason, field count and whether the file is over budget.
WITH l AS (
  SELECT source_file, snapshot_date, line_no, line, regexp_replace(line, '\r$', '') AS text FROM hr_feed_lines
), c AS (
  SELECT *, string_split(text, chr(9)) AS f FROM l WHERE line_no <> 1 AND text <> ''
), r AS (
  SELECT source_file, snapshot_date, line_no, line,
         CASE WHEN len(f) <> 18 THEN 'field_count'
              WHEN list_max(list_transform(f, lambda x: length(x))) > 1000 THEN 'too_long' END AS reason,
         CAST(len(f) AS INTEGER) AS field_count
  FROM c
)
SELECT r.*, count(*) OVER (PARTITION BY source_file) > 10 AS file_failed
FROM r WHERE reason IS NOT NULL
