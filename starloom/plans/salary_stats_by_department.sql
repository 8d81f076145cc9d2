-- Headcount and salary figures per department, exact repeated rows counted once.
WITH f AS (SELECT DISTINCT * FROM wh_employee),
d AS (SELECT DISTINCT member_id, member_desc FROM wh_dimension_members WHERE dimension = 'department')
SELECT f.department_id, d.member_desc AS department_desc,
       count(DISTINCT f.emp_id) AS employees,
       count(f.salary) AS salaried,
       CAST(sum(CAST(round(f.salary, 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS salary_total,
       min(f.salary) AS salary_min, max(f.salary) AS salary_max, avg(f.salary) AS salary_avg
FROM f LEFT JOIN d ON d.member_id = f.department_id
GROUP BY f.department_id, d.member_desc
