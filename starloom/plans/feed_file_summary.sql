-- Per delivered file: line counts by kind, header and line-ending checks.
WITH l AS (
  SELECT *, regexp_replace(line, '\r$', '') AS text FROM hr_feed_lines
), c AS (
  SELECT *, string_split(text, chr(9)) AS f,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN text = '' THEN 'blank'
              WHEN len(string_split(text, chr(9))) <> 18 THEN 'reject'
              WHEN list_max(list_transform(string_split(text, chr(9)), lambda x: length(x))) > 1000 THEN 'reject'
              ELSE 'data' END AS kind
  FROM l
), s AS (
  SELECT source_file, min(snapshot_date) AS snapshot_date, min(received_at) AS received_at,
         count(*) AS lines,
         count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
         count(*) FILTER (WHERE kind = 'data') AS data_lines,
         count(*) FILTER (WHERE kind = 'reject') AS rejected_lines,
         coalesce(bool_or(kind = 'header' AND regexp_replace(text, '^' || chr(65279), '') = replace('EmpID\tEmployeeName\tSex\tHireDate\tPositionID\tPositionDesc\tDepartmentDesc\tShiftDesc\tContractTypeDesc\tMaritalStatusDesc\tBirthDate\tCitizenshipDesc\tRaceDesc\tSalary\tTerminationDate\tSituationID\tSituationDesc\tTerminationReason', '\t', chr(9))), false) AS header_ok,
         bool_and(suffix(line, chr(13))) AS crlf
  FROM c GROUP BY source_file
)
SELECT *, rejected_lines <= 10 AS load_allowed FROM s
