-- Values of the 2022-03-01 staged snapshot that fail conversion, with their counts.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id_value,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date_value,
         CASE WHEN regexp_matches(birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date_value,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date_value,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary_value,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id_value
  FROM hr_staged_rows WHERE snapshot_date = DATE '2022-03-01'
), f AS (
  SELECT source_file, emp_id AS emp_id_text, 'emp_id' AS column_name, emp_id AS value FROM t WHERE emp_id IS NOT NULL AND emp_id_value IS NULL
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'hire_date' AS column_name, hire_date AS value FROM t WHERE hire_date IS NOT NULL AND hire_date_value IS NULL
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'birth_date' AS column_name, birth_date AS value FROM t WHERE birth_date IS NOT NULL AND birth_date_value IS NULL
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'termination_date' AS column_name, termination_date AS value FROM t WHERE termination_date IS NOT NULL AND termination_date_value IS NULL
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'salary' AS column_name, salary AS value FROM t WHERE salary IS NOT NULL AND salary_value IS NULL
  UNION ALL SELECT source_file, emp_id AS emp_id_text, 'situation_id' AS column_name, situation_id AS value FROM t WHERE situation_id IS NOT NULL AND situation_id_value IS NULL
)
SELECT source_file, emp_id_text, column_name, value, count(*) AS occurrences
FROM f GROUP BY ALL
