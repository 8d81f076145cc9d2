-- Keys of the 2021-07-01 staged snapshot that would let two rows update one warehouse row.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id_value,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date_value,
         CASE WHEN regexp_matches(birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date_value,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date_value,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary_value,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id_value
  FROM hr_staged_rows WHERE snapshot_date = DATE '2021-07-01'
), ids AS (
  SELECT 'emp_id' AS "check", CAST(emp_id_value AS VARCHAR) AS key, count(*) AS occurrences
  FROM t WHERE emp_id_value IS NOT NULL GROUP BY emp_id_value HAVING count(*) > 1
), titles AS (
  SELECT lower(rtrim(position_desc)) AS key,
         CASE WHEN lower(rtrim(position_desc)) = 'accountant i' AND department_desc IS NOT NULL
              THEN 'accountant i' ELSE lower(rtrim(department_desc)) END AS dept
  FROM t WHERE position_desc IS NOT NULL
), sits AS (
  SELECT CAST(situation_id_value AS VARCHAR) AS key, lower(rtrim(situation_desc)) AS d
  FROM t WHERE situation_id_value IS NOT NULL
)
SELECT * FROM ids
UNION ALL
SELECT 'position_department', key, count(DISTINCT dept) + max(CASE WHEN dept IS NULL THEN 1 ELSE 0 END)
FROM titles GROUP BY key
HAVING count(DISTINCT dept) + max(CASE WHEN dept IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT 'situation_desc', key, count(DISTINCT d) + max(CASE WHEN d IS NULL THEN 1 ELSE 0 END)
FROM sits GROUP BY key
HAVING count(DISTINCT d) + max(CASE WHEN d IS NULL THEN 1 ELSE 0 END) > 1
