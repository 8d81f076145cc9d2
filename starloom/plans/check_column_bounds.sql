-- Text of the 2022-03-01 staged snapshot wider than its column, and ids out of range.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id_value,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date_value,
         CASE WHEN regexp_matches(birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date_value,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date_value,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary_value,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id_value
  FROM hr_staged_rows WHERE snapshot_date = DATE '2022-03-01'
), w AS (
  SELECT source_file, emp_id AS emp_id_text, 'employee_name' AS column_name, employee_name AS value, CAST(50 AS BIGINT) AS limit_value, CAST(length(rtrim(employee_name)) AS INTEGER) AS length FROM t WHERE length(rtrim(employee_name)) > 50
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'sex' AS column_name, sex AS value, CAST(1 AS BIGINT) AS limit_value, CAST(length(rtrim(sex)) AS INTEGER) AS length FROM t WHERE length(rtrim(sex)) > 1
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'position_desc' AS column_name, position_desc AS value, CAST(50 AS BIGINT) AS limit_value, CAST(length(rtrim(position_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(position_desc)) > 50
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'department_desc' AS column_name, department_desc AS value, CAST(50 AS BIGINT) AS limit_value, CAST(length(rtrim(department_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(department_desc)) > 50
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'shift_desc' AS column_name, shift_desc AS value, CAST(15 AS BIGINT) AS limit_value, CAST(length(rtrim(shift_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(shift_desc)) > 15
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'contract_type_desc' AS column_name, contract_type_desc AS value, CAST(50 AS BIGINT) AS limit_value, CAST(length(rtrim(contract_type_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(contract_type_desc)) > 50
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'marital_status_desc' AS column_name, marital_status_desc AS value, CAST(15 AS BIGINT) AS limit_value, CAST(length(rtrim(marital_status_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(marital_status_desc)) > 15
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'citizenship_desc' AS column_name, citizenship_desc AS value, CAST(50 AS BIGINT) AS limit_value, CAST(length(rtrim(citizenship_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(citizenship_desc)) > 50
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'race_desc' AS column_name, race_desc AS value, CAST(50 AS BIGINT) AS limit_value, CAST(length(rtrim(race_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(race_desc)) > 50
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'situation_desc' AS column_name, situation_desc AS value, CAST(50 AS BIGINT) AS limit_value, CAST(length(rtrim(situation_desc)) AS INTEGER) AS length FROM t WHERE length(rtrim(situation_desc)) > 50
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'termination_reason' AS column_name, termination_reason AS value, CAST(1000 AS BIGINT) AS limit_value, CAST(length(rtrim(termination_reason)) AS INTEGER) AS length FROM t WHERE length(rtrim(termination_reason)) > 1000
  UNION ALL SELECT source_file, emp_id, 'emp_id', emp_id, CAST(2147483647 AS BIGINT), CAST(NULL AS INTEGER)
  FROM t WHERE emp_id_value > 2147483647
)
SELECT source_file, emp_id_text, column_name, value, limit_value, length, count(*) AS occurrences
FROM w GROUP BY ALL
