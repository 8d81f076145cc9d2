-- Employees per department and age group with the group's share of its department.
WITH v AS (
  SELECT emp_id, department_id,
         CASE
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 15 AND 19 THEN '15-19'
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 20 AND 29 THEN '20-29'
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 30 AND 39 THEN '30-39'
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 40 AND 49 THEN '40-49'
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 50 AND 59 THEN '50-59'
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 60 AND 69 THEN '60-69'
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 70 AND 79 THEN '70-79'
           WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) >= 80 THEN '>80'
           ELSE 'Not Informed'
         END AS age_group
  FROM wh_employee
), d AS (
  SELECT DISTINCT member_id, member_desc FROM wh_dimension_members WHERE dimension = 'department'
), t AS (
  SELECT department_id, count(DISTINCT emp_id) AS total FROM v GROUP BY department_id
), g AS (
  SELECT department_id, age_group, count(DISTINCT emp_id) AS employees FROM v GROUP BY department_id, age_group
)
SELECT g.department_id, d.member_desc AS department_desc, g.age_group, g.employees,
       g.employees / t.total AS share
FROM g JOIN t USING (department_id) LEFT JOIN d ON d.member_id = g.department_id
