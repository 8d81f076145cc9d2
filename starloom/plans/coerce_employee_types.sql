-- Typed values of the 2021-01-01 staged snapshot with the columns that failed to convert.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id_value,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date_value,
         CASE WHEN regexp_matches(birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date_value,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date_value,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary_value,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id_value
  FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
)
SELECT source_file, emp_id AS emp_id_text, emp_id_value AS emp_id, hire_date_value AS hire_date,
       birth_date_value AS birth_date, termination_date_value AS termination_date, salary_value AS salary,
       situation_id_value AS situation_id,
       list_filter([CASE WHEN emp_id IS NOT NULL AND emp_id_value IS NULL THEN 'emp_id' END, CASE WHEN hire_date IS NOT NULL AND hire_date_value IS NULL THEN 'hire_date' END, CASE WHEN birth_date IS NOT NULL AND birth_date_value IS NULL THEN 'birth_date' END, CASE WHEN termination_date IS NOT NULL AND termination_date_value IS NULL THEN 'termination_date' END, CASE WHEN salary IS NOT NULL AND salary_value IS NULL THEN 'salary' END, CASE WHEN situation_id IS NOT NULL AND situation_id_value IS NULL THEN 'situation_id' END], lambda x: x IS NOT NULL) AS failed_columns
FROM t
