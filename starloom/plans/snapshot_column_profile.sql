-- Per snapshot and text field: rows, NULLs, blanks, distinct values, widest value.
WITH cells AS (
  SELECT snapshot_date, 'emp_id' AS column_name, emp_id AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'employee_name' AS column_name, employee_name AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'sex' AS column_name, sex AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'hire_date' AS column_name, hire_date AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'position_id' AS column_name, position_id AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'position_desc' AS column_name, position_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'department_desc' AS column_name, department_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'shift_desc' AS column_name, shift_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'contract_type_desc' AS column_name, contract_type_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'marital_status_desc' AS column_name, marital_status_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'birth_date' AS column_name, birth_date AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'citizenship_desc' AS column_name, citizenship_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'race_desc' AS column_name, race_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'salary' AS column_name, salary AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'termination_date' AS column_name, termination_date AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'situation_id' AS column_name, situation_id AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'situation_desc' AS column_name, situation_desc AS value FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'termination_reason' AS column_name, termination_reason AS value FROM hr_staged_rows
)
SELECT snapshot_date, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(value) = '') AS blanks,
       count(DISTINCT value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells
GROUP BY snapshot_date, column_name
