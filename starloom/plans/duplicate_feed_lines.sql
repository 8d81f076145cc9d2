-- Data lines delivered more than once within one snapshot, with their first place.
WITH l AS (
  SELECT snapshot_date, source_file, line_no, regexp_replace(line, '\r$', '') AS text FROM hr_feed_lines
)
SELECT snapshot_date, text AS line, count(*) AS occurrences,
       arg_min(source_file, (source_file, line_no)) AS first_file,
       CAST(arg_min(line_no, (source_file, line_no)) AS INTEGER) AS first_line_no
FROM l WHERE line_no <> 1 AND text <> ''
GROUP BY snapshot_date, text
HAVING count(*) > 1
