-- Accepted feed lines as the 18 staging fields, bound by position.
WITH l AS (
  SELECT source_file, snapshot_date, line_no, regexp_replace(line, '\r$', '') AS text FROM hr_feed_lines
), c AS (
  SELECT *, string_split(text, chr(9)) AS f FROM l WHERE line_no <> 1 AND text <> ''
)
SELECT source_file, snapshot_date, line_no,
       nullif(f[1], '') AS emp_id,
       nullif(f[2], '') AS employee_name,
       nullif(f[3], '') AS sex,
       nullif(f[4], '') AS hire_date,
       nullif(f[5], '') AS position_id,
       nullif(f[6], '') AS position_desc,
       nullif(f[7], '') AS department_desc,
       nullif(f[8], '') AS shift_desc,
       nullif(f[9], '') AS contract_type_desc,
       nullif(f[10], '') AS marital_status_desc,
       nullif(f[11], '') AS birth_date,
       nullif(f[12], '') AS citizenship_desc,
       nullif(f[13], '') AS race_desc,
       nullif(f[14], '') AS salary,
       nullif(f[15], '') AS termination_date,
       nullif(f[16], '') AS situation_id,
       nullif(f[17], '') AS situation_desc,
       nullif(f[18], '') AS termination_reason
FROM c
WHERE len(f) = 18 AND list_max(list_transform(f, lambda x: length(x))) <= 1000
