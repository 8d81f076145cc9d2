-- Employees, bad hires and their rate per position.
WITH v AS (
  SELECT emp_id, position_id,
         CASE WHEN retention_days < 60 AND situation_id = 4 THEN 1 ELSE 0 END AS bad_hiring
  FROM wh_employee
), p AS (
  SELECT DISTINCT member_id, member_desc FROM wh_dimension_members WHERE dimension = 'position'
), g AS (
  SELECT position_id, count(DISTINCT emp_id) AS employees,
         count(DISTINCT CASE WHEN bad_hiring = 1 THEN emp_id END) AS bad_hires
  FROM v GROUP BY position_id
)
SELECT g.position_id, p.member_desc AS position_desc, g.employees, g.bad_hires,
       g.bad_hires / g.employees AS bad_hire_rate
FROM g LEFT JOIN p ON p.member_id = g.position_id
