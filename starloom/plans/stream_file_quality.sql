-- Final per-file quality of the feed stream: accepted and rejected lines, budget, repeated data lines.
WITH l AS (
  SELECT source_file, snapshot_date, line_no, regexp_replace(line, '\r$', '') AS text FROM hr_feed_lines
), c AS (
  SELECT *,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN text = '' THEN 'blank'
              WHEN len(string_split(text, chr(9))) <> 18 THEN 'reject'
              WHEN list_max(list_transform(string_split(text, chr(9)), lambda x: length(x))) > 1000 THEN 'reject'
              ELSE 'data' END AS kind
  FROM l
), dup AS (
  SELECT d.source_file, count(*) AS duplicate_lines
  FROM c d
  WHERE d.kind = 'data'
    AND EXISTS (SELECT 1 FROM c e WHERE e.source_file = d.source_file AND e.line_no < d.line_no AND e.text = d.text)
  GROUP BY d.source_file
)
SELECT c.source_file, min(c.snapshot_date) AS snapshot_date,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) FILTER (WHERE kind = 'reject') AS rejected_lines,
       count(*) FILTER (WHERE kind = 'reject') <= 10 AS load_allowed,
       coalesce(any_value(dup.duplicate_lines), 0) AS duplicate_lines
FROM c LEFT JOIN dup USING (source_file)
GROUP BY c.source_file
