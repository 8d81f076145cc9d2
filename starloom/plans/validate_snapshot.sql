-- Every check a load of the staged 2022-03-01 snapshot makes, as check, subject, key and occurrences.
-- Dimension keys of the would-be state are unique by construction; its foreign keys break only when the
-- situation sync fails (every situation id is then orphaned) or a title is overridden to a department key
-- the sync did not keep.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id_value,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date_value,
         CASE WHEN regexp_matches(birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date_value,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date_value,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary_value,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id_value
  FROM hr_staged_rows WHERE snapshot_date = DATE '2022-03-01'
), row_checks AS (
  SELECT 'conversion_failures' AS "check", source_file AS subject, emp_id AS key FROM t WHERE emp_id IS NOT NULL AND emp_id_value IS NULL
  UNION ALL SELECT 'conversion_failures' AS "check", source_file AS subject, hire_date AS key FROM t WHERE hire_date IS NOT NULL AND hire_date_value IS NULL
  UNION ALL SELECT 'conversion_failures' AS "check", source_file AS subject, birth_date AS key FROM t WHERE birth_date IS NOT NULL AND birth_date_value IS NULL
  UNION ALL SELECT 'conversion_failures' AS "check", source_file AS subject, termination_date AS key FROM t WHERE termination_date IS NOT NULL AND termination_date_value IS NULL
  UNION ALL SELECT 'conversion_failures' AS "check", source_file AS subject, salary AS key FROM t WHERE salary IS NOT NULL AND salary_value IS NULL
  UNION ALL SELECT 'conversion_failures' AS "check", source_file AS subject, situation_id AS key FROM t WHERE situation_id IS NOT NULL AND situation_id_value IS NULL
  UNION ALL SELECT 'check_required_keys', source_file, emp_id FROM t
            WHERE emp_id_value IS NULL OR situation_id_value IS NULL OR (marital_status_desc IS NULL OR trim(marital_status_desc) = '') OR (position_desc IS NULL OR trim(position_desc) = '') OR (department_desc IS NULL OR trim(department_desc) = '') OR (shift_desc IS NULL OR trim(shift_desc) = '') OR (citizenship_desc IS NULL OR trim(citizenship_desc) = '') OR (contract_type_desc IS NULL OR trim(contract_type_desc) = '') OR (race_desc IS NULL OR trim(race_desc) = '') OR ((department_desc IS NULL OR trim(department_desc) = '') AND NOT (position_desc IS NULL OR trim(position_desc) = ''))
  UNION ALL SELECT 'check_column_bounds', source_file, employee_name FROM t WHERE length(rtrim(employee_name)) > 50
  UNION ALL SELECT 'check_column_bounds', source_file, sex FROM t WHERE length(rtrim(sex)) > 1
  UNION ALL SELECT 'check_column_bounds', source_file, position_desc FROM t WHERE length(rtrim(position_desc)) > 50
  UNION ALL SELECT 'check_column_bounds', source_file, department_desc FROM t WHERE length(rtrim(department_desc)) > 50
  UNION ALL SELECT 'check_column_bounds', source_file, shift_desc FROM t WHERE length(rtrim(shift_desc)) > 15
  UNION ALL SELECT 'check_column_bounds', source_file, contract_type_desc FROM t WHERE length(rtrim(contract_type_desc)) > 50
  UNION ALL SELECT 'check_column_bounds', source_file, marital_status_desc FROM t WHERE length(rtrim(marital_status_desc)) > 15
  UNION ALL SELECT 'check_column_bounds', source_file, citizenship_desc FROM t WHERE length(rtrim(citizenship_desc)) > 50
  UNION ALL SELECT 'check_column_bounds', source_file, race_desc FROM t WHERE length(rtrim(race_desc)) > 50
  UNION ALL SELECT 'check_column_bounds', source_file, situation_desc FROM t WHERE length(rtrim(situation_desc)) > 50
  UNION ALL SELECT 'check_column_bounds', source_file, termination_reason FROM t WHERE length(rtrim(termination_reason)) > 1000
  UNION ALL SELECT 'check_column_bounds', source_file, emp_id FROM t WHERE emp_id_value > 2147483647
), titles AS (
  SELECT lower(rtrim(position_desc)) AS key,
         CASE WHEN lower(rtrim(position_desc)) = 'accountant i' AND department_desc IS NOT NULL
              THEN 'accountant i' ELSE lower(rtrim(department_desc)) END AS dept
  FROM t WHERE position_desc IS NOT NULL
), sits AS (
  SELECT CAST(situation_id_value AS VARCHAR) AS key, lower(rtrim(situation_desc)) AS d
  FROM t WHERE situation_id_value IS NOT NULL
), title_checks AS (
  SELECT nullif(lower(rtrim(position_desc)), '') AS title FROM t
  WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL
  GROUP BY 1
  HAVING count(DISTINCT CASE WHEN lower(rtrim(position_desc)) = 'accountant i'
                                  AND nullif(lower(rtrim(department_desc)), '') IS NOT NULL
                             THEN 'accountant i' ELSE nullif(lower(rtrim(department_desc)), '') END)
         + max(CASE WHEN nullif(lower(rtrim(department_desc)), '') IS NULL THEN 1 ELSE 0 END) <> 1
      OR max(nullif(lower(rtrim(department_desc)), '')) IS NULL
), cardinality AS (
  SELECT 'employee' AS subject, CAST(emp_id_value AS VARCHAR) AS key, count(*) AS occurrences
  FROM t WHERE emp_id_value IS NOT NULL GROUP BY emp_id_value HAVING count(*) > 1
  UNION ALL
  SELECT 'position', key, count(DISTINCT dept) + max(CASE WHEN dept IS NULL THEN 1 ELSE 0 END)
  FROM titles GROUP BY key HAVING count(DISTINCT dept) + max(CASE WHEN dept IS NULL THEN 1 ELSE 0 END) > 1
  UNION ALL
  SELECT 'situation', key, count(DISTINCT d) + max(CASE WHEN d IS NULL THEN 1 ELSE 0 END)
  FROM sits GROUP BY key HAVING count(DISTINCT d) + max(CASE WHEN d IS NULL THEN 1 ELSE 0 END) > 1
)
SELECT "check", subject, key, count(*) AS occurrences FROM row_checks GROUP BY ALL
UNION ALL
SELECT 'check_merge_cardinality', subject, key, occurrences FROM cardinality
UNION ALL
SELECT 'check_foreign_keys', 'fact.situation_id', CAST(situation_id_value AS VARCHAR), count(*)
FROM t
WHERE situation_id_value IS NOT NULL AND EXISTS (SELECT 1 FROM cardinality WHERE subject = 'situation')
GROUP BY situation_id_value
UNION ALL
SELECT 'check_foreign_keys', 'position.department_id', '1', 1
WHERE NOT EXISTS (SELECT 1 FROM title_checks)
  AND EXISTS (SELECT 1 FROM titles WHERE key = 'accountant i' AND dept IS NOT NULL)
  AND 1 NOT IN (
    SELECT min(member_id)
    FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
    WHERE dimension = 'department' AND member_desc IS NOT NULL
      AND lower(rtrim(member_desc)) IN (SELECT nullif(lower(rtrim(department_desc)), '') FROM t)
    GROUP BY lower(rtrim(member_desc)))
