-- People still employed per department and shift, with shift times.
WITH a AS (
  SELECT department_id, shift_id, count(DISTINCT emp_id) AS employees
  FROM wh_employee WHERE termination_date = DATE '1900-01-01'
  GROUP BY department_id, shift_id
), d AS (
  SELECT DISTINCT member_id, member_desc FROM wh_dimension_members WHERE dimension = 'department'
), s AS (
  SELECT DISTINCT member_id, member_desc, start_time, end_time FROM wh_dimension_members WHERE dimension = 'shift'
)
SELECT a.department_id, a.shift_id, d.member_desc AS department_desc, s.member_desc AS shift_desc,
       s.start_time, s.end_time, a.employees
FROM a LEFT JOIN d ON d.member_id = a.department_id LEFT JOIN s ON s.member_id = a.shift_id
