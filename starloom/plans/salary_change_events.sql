-- Every salary change between the snapshots that list an employee exactly once.
WITH r AS (
  SELECT snapshot_date,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$')
              THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0
              WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$')
              THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS sal
  FROM hr_staged_rows
), once AS (
  SELECT emp, snapshot_date, any_value(sal) AS sal FROM r WHERE emp IS NOT NULL
  GROUP BY emp, snapshot_date HAVING count(*) = 1
), w AS (
  SELECT emp, snapshot_date, sal,
         lag(snapshot_date) OVER (PARTITION BY emp ORDER BY snapshot_date) AS previous_date,
         lag(sal) OVER (PARTITION BY emp ORDER BY snapshot_date) AS previous_salary
  FROM once
)
SELECT emp AS emp_id, snapshot_date, previous_date, previous_salary, sal AS salary
FROM w WHERE previous_date IS NOT NULL AND sal IS DISTINCT FROM previous_salary
