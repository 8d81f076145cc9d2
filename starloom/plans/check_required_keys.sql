-- Rows of the 2022-03-01 staged snapshot that would leave a required fact key empty.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id_value,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date_value,
         CASE WHEN regexp_matches(birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date_value,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date_value,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary_value,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id_value
  FROM hr_staged_rows WHERE snapshot_date = DATE '2022-03-01'
), m AS (
  SELECT source_file, emp_id AS emp_id_text,
         list_filter([CASE WHEN emp_id_value IS NULL THEN 'emp_id' END,
                          CASE WHEN situation_id_value IS NULL THEN 'situation_id' END,
                          CASE WHEN (marital_status_desc IS NULL OR trim(marital_status_desc) = '') THEN 'marital_status_desc' END,
                          CASE WHEN (position_desc IS NULL OR trim(position_desc) = '') THEN 'position_desc' END,
                          CASE WHEN (department_desc IS NULL OR trim(department_desc) = '') THEN 'department_desc' END,
                          CASE WHEN (shift_desc IS NULL OR trim(shift_desc) = '') THEN 'shift_desc' END,
                          CASE WHEN (citizenship_desc IS NULL OR trim(citizenship_desc) = '') THEN 'citizenship_desc' END,
                          CASE WHEN (contract_type_desc IS NULL OR trim(contract_type_desc) = '') THEN 'contract_type_desc' END,
                          CASE WHEN (race_desc IS NULL OR trim(race_desc) = '') THEN 'race_desc' END,
                          CASE WHEN (department_desc IS NULL OR trim(department_desc) = '') AND NOT (position_desc IS NULL OR trim(position_desc) = '') THEN 'position_department' END], lambda x: x IS NOT NULL) AS missing
  FROM t
)
SELECT * FROM m WHERE len(missing) > 0
